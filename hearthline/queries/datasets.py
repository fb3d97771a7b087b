"""Dataset preparation queries on the lot archive: features, strata, splits and quality checks."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from hearthline.columns import LINE_CHANNELS, TARGET, feature_columns
from hearthline.functions.parsing import format_timestamp
from hearthline.functions.sql import literal, nan_to_null_columns, quote_identifier
from hearthline.operators import features, formulas, selection, splitting
from hearthline.plans import prepare
from hearthline.queries.inputs import read_lot_archive
from hearthline.session import new_unique_path, run_concurrently
from hearthline.sources.splits import SplitFolders
from hearthline.sources.tables import read_table


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every valid engineer-written formula on every lot row."""
    lots = read_lot_archive(spark, data_dir)
    definitions = read_table(spark, data_dir, "feature_formulas")
    expressions = prepare.add_derived_features(
        lots, definitions, new_unique_path(spark, "formulas")
    )
    return formulas.derived_values(lots, expressions, keep=["row_id", "lot_no"])


def target_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row its exact defect-rate quartile."""
    return splitting.with_strata(
        read_lot_archive(spark, data_dir).select("row_id", "lot_no", TARGET)
    )


def approx_target_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row an approximate quartile, using a single-pass quantile sketch."""
    return splitting.with_approximate_strata(
        read_lot_archive(spark, data_dir).select("row_id", TARGET)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new 60/20/20 split of the rows with exact sizes, stratified by quartile."""
    split_rows = splitting.stratified_split(read_lot_archive(spark, data_dir), "row_id")
    SplitFolders(spark, new_unique_path(spark, "lots")).write(
        split_rows.drop("stratum"), by="new_split"
    )
    return split_rows.select("row_id", "lot_no", "stratum", "new_split")


def stable_lot_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each lot to a single split that stays the same as the table grows."""
    return splitting.stable_split(
        read_lot_archive(spark, data_dir).select("row_id", "lot_no")
    )


def capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic sample of at most 2,000 train rows used for quick explanations."""
    train = read_lot_archive(spark, data_dir, "train")
    return splitting.capped_sample(train.select("row_id", "lot_no", TARGET))


def write_and_read_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the archive through CSV split folders, reading them back by split name aliases."""
    folders = SplitFolders(spark, new_unique_path(spark, "lots"), "csv")
    folders.write(read_lot_archive(spark, data_dir))

    def read_split(name: str) -> DataFrame:
        lots = folders.read(name)
        feature_cols = feature_columns(lots)
        return lots.selectExpr(
            "row_id",
            f"{literal(name)} AS requested",
            "lot_no",
            "string(work_date) AS work_date",
            f"{format_timestamp('last_seen')} AS last_seen",
            TARGET,
            f"{len(feature_cols)} AS n_features",
            *map(quote_identifier, feature_cols),
        )

    read_tasks = (partial(read_split, name) for name in ("Training", "VAL", "test"))
    return reduce(DataFrame.union, run_concurrently(spark, read_tasks))


def select_tunables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation rows' current tunable feature values under three selection methods.

    The explicit list includes belt speed, which is skipped for lines that do not log it.
    """
    rows = read_lot_archive(spark, data_dir, "validation")
    feature_cols = feature_columns(rows)
    selections = {
        "listed": features.select_tunable_features(
            feature_cols, listed=(*LINE_CHANNELS.settings, "belt_speed_mean")
        ),
        "keyword": features.select_tunable_features(feature_cols),
        "first_five": features.select_tunable_features(feature_cols, first=5),
    }
    return features.tunable_values(rows, selections, keep=["row_id", "lot_no"])


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's range on the train split, which bounds every setting search."""
    ranges = features.feature_ranges(
        read_lot_archive(spark, data_dir, "train"), LINE_CHANNELS.features
    )
    is_setting = (
        f"array_contains({literal(LINE_CHANNELS.settings)}, feature) AS is_setting"
    )
    return ranges.selectExpr("feature", is_setting, "n_values", "lo", "hi")


def median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of every feature per split, as a baseline lot."""
    return features.feature_medians(
        read_lot_archive(spark, data_dir), LINE_CHANNELS.features, by=["split_name"]
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``median_baseline`` in a single scan using quantile sketches."""
    return features.approximate_medians(
        read_lot_archive(spark, data_dir), LINE_CHANNELS.features, by=["split_name"]
    )


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots that appear in multiple splits and so make held-out metrics too optimistic."""
    return splitting.find_split_leakage(read_lot_archive(spark, data_dir))


def out_of_range_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find held-out values outside the training range, where trees cannot extrapolate."""
    lots = read_lot_archive(spark, data_dir)
    bounds = features.observed_bounds(
        splitting.filter_by_split(lots, "train"), LINE_CHANNELS.features
    )
    held_out = lots.filter("split_name IN ('validation', 'test')")
    return features.find_out_of_range_values(
        held_out, bounds, keep=["row_id", "lot_no", "split_name"]
    )


def lot_base_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each split's lots in order of first appearance, with the row a search starts from."""
    return selection.get_ordered_base_rows(
        read_lot_archive(spark, data_dir)
    ).selectExpr(
        "split_name",
        "lot_no",
        "position",
        "row_id",
        "n_rows",
        *nan_to_null_columns(LINE_CHANNELS.features),
    )
