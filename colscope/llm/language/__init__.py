"""Language identification using unigram models that marginalise over all segmentations of a text."""

from colscope.llm.language.identifier import (
    UNDETERMINED,
    LanguageModel,
    fit_languages,
    identify_languages,
)
from colscope.llm.language.lattice import Vocabulary

__all__ = [
    "UNDETERMINED",
    "LanguageModel",
    "Vocabulary",
    "fit_languages",
    "identify_languages",
]
