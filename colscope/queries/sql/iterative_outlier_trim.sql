-- Trim each channel's prices until no outlier is left.
WITH RECURSIVE passes AS (
    SELECT canal, 0 AS rounds, count(*) AS started, list(precio) AS kept
    FROM purchases WHERE isfinite(precio) GROUP BY canal
    UNION ALL
    SELECT canal, rounds + 1, started, remaining
    FROM (
        SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1, list_aggregate(kept, 'quantile_cont', 0.75) AS q3
        FROM passes
    ), LATERAL (
        SELECT list(x) AS remaining FROM unnest(kept) AS prices(x)
        WHERE x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-6 AND q3 + 1.5 * (q3 - q1) + 1e-6
    )
    WHERE len(remaining) < len(kept)
),
settled AS (
    SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1, list_aggregate(kept, 'quantile_cont', 0.75) AS q3
    FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY canal)
)
SELECT canal, rounds, len(kept) AS kept_count, started - len(kept) AS removed_count,
    q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence, list_avg(kept) AS mean
FROM settled
