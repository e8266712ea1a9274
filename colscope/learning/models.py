"""Convergence checks, persistence and loading for fitted models."""

import json
import uuid
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from colscope.functions.columns import resolve_fields
from colscope.learning.levels import LevelEffects, with_levels
from colscope.sources.files import escape_glob, find_paths
from colscope.sources.store import publish, read_output

# A fit converges when an iteration's relative loss improvement is below ``tol``. ``maxIter`` is only a safety limit.
FIT_OPTIONS = {"tol": 1e-5, "maxIter": 2000}


def require_converged(model: Model) -> Model:
    """Return the model, or raise ``RuntimeError`` if its fit reached the iteration limit."""
    if model.summary.totalIterations >= model.getMaxIter():
        raise RuntimeError(f"the fit did not settle in {model.getMaxIter()} passes")
    return model


@dataclass(frozen=True)
class FormulaModel:
    """A model whose ``outputs`` are SQL expressions over ``cells`` and the levels of ``categories``."""

    cells: dict[str, str]
    categories: list[str]
    levels: LevelEffects
    outputs: dict[str, str]

    def transform(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the model's output columns added."""
        result_df = self.levels.beside(
            with_levels(df, resolve_fields(df, self.categories))
        )
        for exprs in (self.cells, self.outputs):
            result_df = result_df.withColumns(
                {name: expr(sql) for name, sql in exprs.items()}
            )
        return result_df.drop("_levels", "_excess", "_weight", *self.cells)

    def save(self, path: str) -> None:
        """Write the formula as JSON and the level effects as Parquet, under a new path."""
        formula_json = json.dumps(
            [self.cells, self.categories, self.levels.relations, self.outputs]
        )
        self.levels.table.sparkSession.range(1, numPartitions=1).select(
            lit(formula_json)
        ).write.text(f"{path}/formula")
        self.levels.table.write.parquet(f"{path}/levels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FormulaModel":
        """Load a model written by ``save``."""
        cells, categories, relations, outputs = json.loads(
            spark.read.text(f"{escape_glob(path)}/formula").first()[0]
        )
        levels = LevelEffects(
            spark.read.parquet(f"{escape_glob(path)}/levels"), relations
        )
        return cls(cells, categories, levels, outputs)


def publish_model(
    model: PipelineModel | FormulaModel | None, report: DataFrame, output_dir: str
) -> None:
    """Save a model under a unique path, then write its one-row ``report`` with that path in ``model_path``.

    The report is written last, so it never points to a partially saved model.
    """
    path = None
    if model is not None:
        path = f"{str(output_dir).rstrip('/')}/models/{uuid.uuid4().hex}"
        model.save(path)
    publish(
        report.withColumn("model_path", lit(path).cast("string")), output_dir, "report"
    )


def load_model(spark: SparkSession, output_dir: str) -> PipelineModel | FormulaModel:
    """Load the model from the latest run that wrote to ``output_dir``."""
    path = read_output(spark, output_dir, "report").first().model_path
    if path is None:
        raise FileNotFoundError(
            f"the latest run in {output_dir} had nothing to train on"
        )
    return (
        FormulaModel.load(spark, path)
        if find_paths(spark, path, "formula")
        else PipelineModel.load(path)
    )
