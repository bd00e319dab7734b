"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is the number of times its text must repeat to reach its target share. Each document's copy
count is drawn from a Poisson distribution with that mean, by inverse-CDF sampling on a hash of its id. Documents are
therefore sampled independently, without grouping them by source, and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    md5,
    octet_length,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.corpus import doc_id, text_or_empty
from reelrank.operators.joins import broadcast_if_small
from reelrank.session import task_count
from reelrank.settings import require
from reelrank.sources.scratch import stage
from reelrank.sources.tables import create_local_df

_RANDOM_BITS = 52


@dataclass(frozen=True)
class Mixture:
    """Target byte share per source, for a mixture ``epochs`` times the total size of the included sources.

    Shares are proportional to ``weights``, and unlisted sources are excluded. Without ``weights``, they are
    proportional to ``size ** (1 / temperature)``: 1 preserves the corpus distribution and higher values flatten it.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        require(
            self.temperature > 0 and self.epochs > 0,
            "temperature and epochs must be positive",
        )
        require(
            all(weight >= 0 for weight in (self.weights or {}).values()),
            "weights must not be negative",
        )


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _hash_uniform(*parts: Column | int | str) -> Column:
    """Hash ``parts`` to a deterministic uniform value in (0, 1)."""
    bits = shiftrightunsigned(
        xxhash64(concat_ws(":", *map(lit, parts))), 64 - _RANDOM_BITS
    )
    return (bits + 0.5) / (1 << _RANDOM_BITS)


def compute_sampling_rates(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return ``n_bytes``, ``target_weight`` and the sampling ``rate`` for each included ``source``.

    Each document counts one extra byte for its end marker, so empty documents have a nonzero size.
    """
    sizes = docs.groupBy(_source()).agg(
        F.sum(octet_length(text_or_empty()) + 1).alias("n_bytes")
    )
    if mixture.weights is None:
        weighted = sizes.withColumn("weight", F.pow("n_bytes", 1 / mixture.temperature))
    else:
        weights_df = create_local_df(
            docs.sparkSession,
            list(mixture.weights.items()),
            "name string, weight double",
        )
        weighted = sizes.join(weights_df, col("source").eqNullSafe(col("name"))).filter(
            col("weight") > 0
        )
    weighted = stage(weighted)
    total_bytes, total_weight = weighted.agg(F.sum("n_bytes"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1)
    rate = share * mixture.epochs * (total_bytes or 0) / col("n_bytes")
    return weighted.select(
        "source", "n_bytes", share.alias("target_weight"), rate.alias("rate")
    )


def _add_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add ``at_most``, the Poisson CDF evaluated at ``fewest``, ``fewest + 1``, ... copies.

    The table covers over ten standard deviations on each side of the mean, well beyond any possible draw. Each
    probability is derived from the previous one in log space to stay numerically stable at large rates.
    """
    rate = col("rate")
    copies = col("copies")
    half_width = 10 * sqrt("rate") + 20
    counts = rates.withColumn("fewest", floor(greatest(rate - half_width, lit(0))))
    counts = counts.withColumn(
        "copies", explode(sequence("fewest", ceil(rate + half_width)))
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy(copies)
    log_ratio = when(copies > col("fewest"), log(rate / copies)).otherwise(0.0)
    masses = counts.withColumn("mass", exp(F.sum(log_ratio).over(cumulative_window)))
    cdf = masses.withColumn(
        "at_most",
        F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
    )
    return cdf.groupBy(*rates.columns, "fewest").agg(
        sort_array(collect_list("at_most")).alias("at_most")
    )


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` has its target byte share in expectation.

    Returns one row per copy: ``document`` (the input row as a struct, to avoid column name collisions), ``copy``
    (1-based), ``n_copies``, the source's ``target_weight`` and ``rate``, and ``shuffle_key`` (the global sort key).
    Null is treated as a separate source. Rows with the same id share a random draw; null ids fall back to the text.
    """
    cdf_df = stage(
        _add_poisson_cdf(compute_sampling_rates(docs, mixture)).withColumnRenamed(
            "source", "name"
        )
    )
    n_tasks = task_count(
        docs.sparkSession,
        cdf_df.agg(F.sum(col("n_bytes") * col("rate"))).first()[0] or 0,
    )
    cdf_df = broadcast_if_small(
        cdf_df, zeroifnull(octet_length("name")) + 8 * size("at_most")
    )

    sampling_key = coalesce(doc_id().cast("string"), md5(text_or_empty())).alias(
        "identity"
    )
    rows = docs.select(struct("*").alias("document"), _source(), sampling_key)
    draws = rows.join(cdf_df, col("source").eqNullSafe(col("name")))
    # Wrap the draw in explode() so that the hash is evaluated once per row rather than once per CDF entry.
    draws = draws.withColumn(
        "draw", explode(array(_hash_uniform(mixture.seed, col("identity"))))
    )
    with_counts = draws.withColumn(
        "n_copies", col("fewest") + size(F.filter("at_most", lambda p: p < col("draw")))
    )
    copy_numbers = when(col("n_copies") > 0, sequence(lit(1), "n_copies"))
    copies = with_counts.withColumn("copy", explode(copy_numbers))

    shuffle_key = _hash_uniform(mixture.seed, col("identity"), col("copy")).alias(
        "shuffle_key"
    )
    keyed = copies.select(
        "document", "copy", "n_copies", "target_weight", "rate", shuffle_key
    )
    # Keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    partition_id = (col("shuffle_key") * n_tasks).cast("int")
    return keyed.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
