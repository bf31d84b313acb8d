"""Windows and joins for skewed data, where a single key may hold a third of the rows.

Both operators first detect hot keys and fall back to the standard plan if there are none. Detection only affects
partitioning: no rows are dropped, and the result is the same for any choice of hot keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import join_null_safe
from tickloom.operators.series import BLOCK, Series
from tickloom.operators.tasks import rows_per_task
from tickloom.sources.workspace import cached, frozen, materialize

MIN_HOT_ROWS_SETTING = "spark.tickloom.minHotRows"
"""Session setting: keys with fewer rows than this are not worth splitting."""

_DEFAULT_MIN_HOT_ROWS = 100_000

# A key is hot if it exceeds one share of the rows: the smaller of rows per core and rows per task. On very large
# tables this threshold is raised so that there are never more than _MAX_HOT_KEYS hot keys.
_BLOCKS_PER_SHARE = 4
_SAMPLES_PER_BLOCK = 8

# These limit the size of every broadcast in this module and the replication factor of a salted join.
_MAX_HOT_KEYS = 25_000
_MAX_SALTS = 1_000

# Spark adds the partition index to a seed, so the seeds are spaced far apart to keep the draws independent.
_SAMPLE_SEED, _SAMPLE_LOT_SEED, _THINNING_SEED, _ROW_LOT_SEED = (
    index << 32 for index in range(4)
)

_CUTS = "_cuts"
_POSITION = "_position"
_SALT = "_salt"
_SALTS = "_salts"


def apply_per_series(
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[Series], DataFrame],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to the series in ``prepare(source)``, splitting hot keys into evenly sized blocks.

    Fixed-width time blocks suit series with at most one row per second. Use this when there is no such bound and a
    single coin, timestamp or duplicated row can make up most of a table.

    ``source`` is sampled eagerly to choose the split points and partition count, so materialize it first if it is
    expensive to compute. Put row-wise steps such as parsing in ``prepare``, which the sampling pass applies only to
    the sampled rows.
    """
    df = prepare(source)
    row_count, split_points = _estimate_size_and_split_points(
        source, prepare, keys, order
    )
    if split_points is None:
        return transform(Series.whole(df, keys, order, row_count))

    # Unlike a join, a filter is pushed down to the scan. A hash collision only sends a cold key down the hot key path.
    hot_hashes, split_counts = zip(
        *split_points.select(F.xxhash64(*keys), F.array_size(_CUTS)).collect()
    )
    is_hot = F.xxhash64(*keys).isin(*hot_hashes)

    # Duplicate rows are assigned to blocks at random. Materialize so that all consumers see the same assignment.
    blocks = materialize(
        _with_blocks(df.where(is_hot), keys, order, split_points, max(split_counts))
    )

    # Set the partition count explicitly: hot rows compress so well that AQE would otherwise coalesce the partitions.
    repartitioned = blocks.repartition(
        sum(split_counts) + len(hot_hashes), *keys, BLOCK
    )
    hot_series = Series(
        repartitioned, keys, order, few_blocks=True, row_count=row_count
    )
    return transform(
        Series.whole(df.where(~is_hot), keys, order, row_count)
    ).unionByName(transform(hot_series))


def join_salted(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Perform an inner or left join on ``key``, salting the hot keys of ``left`` with a hash of ``spread_by``.

    AQE cannot handle the skew if ``right`` comes directly from an aggregate, or if the input is small and only the
    output is large. ``fan_out`` estimates the rows of work generated per match. ``left`` is scanned twice.
    """
    rows_per_salt = max(_get_min_hot_rows(left) // fan_out, 1)
    num_salts = F.least(F.ceil(F.count("*") / rows_per_salt), F.lit(_MAX_SALTS)).alias(
        _SALTS
    )
    top_keys = (
        left.groupBy(key)
        .agg(num_salts)
        .where(F.col(_SALTS) > 1)
        .orderBy(F.desc(_SALTS))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = frozen(top_keys)
    if hot_keys.isEmpty():
        return left.join(right, key, how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return join_null_safe(df, F.broadcast(hot_keys), [key], "left").fillna(
            {_SALTS: 1}
        )

    salted = with_salt_count(left).withColumn(
        _SALT, F.pmod(F.xxhash64(spread_by), _SALTS)
    )
    replicated = with_salt_count(right).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1))
    )
    return (
        salted.drop(_SALTS).join(replicated.drop(_SALTS), [key, _SALT], how).drop(_SALT)
    )


def _get_min_hot_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS))
    )


def _with_position(df: DataFrame, order: Sequence[str], seed: int) -> DataFrame:
    """Add a sort key with a random tiebreaker, so that a split point can fall between duplicate rows."""
    return df.withColumn(_POSITION, F.struct(*order, F.rand(seed).alias("_lot")))


def _estimate_size_and_split_points(
    source: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    order: Sequence[str],
) -> tuple[int, DataFrame | None]:
    """Return the estimated row count and the sorted split points per hot key (``None`` if there are none)."""
    min_hot_rows = _get_min_hot_rows(source)
    cores = source.sparkSession.sparkContext.defaultParallelism
    samples_per_share = _SAMPLES_PER_BLOCK * _BLOCKS_PER_SHARE
    sample_rate = min(1.0, samples_per_share / min_hot_rows)

    prepared_sample = _with_position(
        prepare(source.sample(sample_rate, _SAMPLE_SEED)), order, _SAMPLE_LOT_SEED
    )
    with cached(prepared_sample.select(*keys, _POSITION)) as sample:
        # Sizes and thresholds below are measured in sampled rows.
        key_counts = sample.groupBy(*keys).count()
        sample_size, max_key_count = (
            size or 0
            for size in key_counts.select(F.sum("count"), F.max("count")).first()
        )
        row_count = round(sample_size / sample_rate)
        task_size = rows_per_task(source.sparkSession) * sample_rate
        threshold = max(
            min(sample_size / cores, task_size),
            min_hot_rows * sample_rate,
            sample_size / _MAX_HOT_KEYS,
        )
        if max_key_count <= threshold:
            return row_count, None

        # Downsample to a few positions per block, which bounds the sort even for the hottest key.
        downsample_rate = min(1.0, samples_per_share / threshold)
        stride = max(round(threshold * downsample_rate / _BLOCKS_PER_SHARE), 1)
        hot_keys = F.broadcast(key_counts.where(F.col("count") > threshold))
        candidates = join_null_safe(
            sample.sample(downsample_rate, _THINNING_SEED), hot_keys, keys, "left_semi"
        )
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(_POSITION))
        selected = candidates.withColumn(
            "_is_cut", F.pmod(row_number, F.lit(stride)) == 0
        ).where("_is_cut")
        split_points = frozen(
            selected.groupBy(*keys).agg(
                F.sort_array(F.collect_list(_POSITION)).alias(_CUTS)
            )
        )
    return row_count, None if split_points.isEmpty() else split_points


def _with_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    split_points: DataFrame,
    max_splits: int,
) -> DataFrame:
    """Assign each row a block ID: the number of split points at or before it, found by binary search."""
    assigned = _with_position(
        join_null_safe(df, F.broadcast(split_points), keys, "left"),
        order,
        _ROW_LOT_SEED,
    )
    assigned = assigned.withColumn(BLOCK, F.lit(0))
    for bit in reversed(range(max_splits.bit_length())):
        candidate_block = F.col(BLOCK) + 2**bit
        is_past_split = F.get(_CUTS, candidate_block - 1) <= F.col(_POSITION)
        assigned = assigned.withColumn(
            BLOCK, F.when(is_past_split, candidate_block).otherwise(F.col(BLOCK))
        )
    return assigned.select(*df.columns, BLOCK)
