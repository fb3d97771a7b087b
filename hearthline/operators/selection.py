"""Select the lots to search and the base row that each search starts from.

A lot's base row is its row with the lowest ``row_id``. Lots are ordered by their base rows unless
a request lists them explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.columns import SPLIT_ALIASES
from hearthline.functions.sql import to_columns
from hearthline.operators.distribution import (
    join_salted,
    join_broadcast_or_salted,
    create_small_df,
)
from hearthline.operators.ranking import top_per_group, with_position, with_rank

# A request for a whole split is exploded into blocks of this many positions before the shuffle.
_BLOCK_SIZE = 10_000


def get_base_rows(lots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the base row of each lot, overall or within each ``by`` group."""
    return top_per_group(lots, [*by, "lot_no"], "row_id", 1).drop("rank")


def get_ordered_base_rows(lots: DataFrame) -> DataFrame:
    """Return each split's base rows with the lot's ``position`` and ``n_rows`` in that split."""
    base_rows = (
        lots.selectExpr(
            "split_name", "lot_no", "struct(* EXCEPT (split_name, lot_no)) AS row"
        )
        .groupBy("split_name", "lot_no")
        .agg(*to_columns("count(*) AS n_rows", "min_by(row, row.row_id) AS row"))
        .select("split_name", "lot_no", "n_rows", "row.*")
    )
    return with_position(base_rows, ["split_name"], ["row_id"])


def with_lot_order(scored_df: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Add lot-level columns to each scored row, computed per split if ``split_name`` is present.

    Adds ``lot_position`` (order of first appearance), an ``is_base`` flag, and the base row's
    prediction as ``baseline_prediction``. Rows with a null lot number are treated as one lot.
    """
    split_expr = (
        "split_name" if "split_name" in scored_df.columns else "'all' AS split_name"
    )
    # Wrap the join keys in structs to make the join null-safe.
    keyed_df = scored_df.selectExpr(
        "*", f"struct({split_expr}) AS _split", "struct(lot_no) AS _lot"
    )
    base_exprs = (
        f"min({order_col}) AS _base",
        f"min_by(predicted_defect_rate, {order_col}) AS _baseline",
    )
    baselines_df = keyed_df.groupBy("_split", "_lot").agg(*to_columns(*base_exprs))
    ranked_df = with_position(baselines_df, ["_split"], ["_base"], "lot_position")
    return join_salted(keyed_df, ranked_df, ["_split", "_lot"]).selectExpr(
        "* EXCEPT (_split, _lot, _base, _baseline)",
        f"{order_col} = _base AS is_base",
        "_baseline AS baseline_prediction",
    )


def filter_lots(
    lots: DataFrame, lot_nos: Sequence[str] | None = None, max_lots: int | None = None
) -> DataFrame:
    """Return up to ``max_lots`` base rows, for the listed lots that exist or else for all lots."""
    if lot_nos:
        indexed_lot_nos = enumerate(dict.fromkeys(lot_nos))
        requested_df = create_small_df(
            lots.sparkSession, indexed_lot_nos, "place bigint, lot_no string"
        )
        indexed_df = join_broadcast_or_salted(lots, requested_df, ["lot_no"])
    else:
        indexed_df = lots.selectExpr("*", "row_id AS place")
    base_rows = get_base_rows(indexed_df)
    if max_lots is not None:
        base_rows = with_position(base_rows, [], ["place"]).filter(
            f"position <= {max_lots}"
        )
    return base_rows.drop("place", "position")


def resolve_requests(requests: DataFrame, stored_models: DataFrame) -> DataFrame:
    """Deduplicate requests and resolve each one's model, split and ``status``.

    A null experiment id defaults to the current model and a null split name to validation. The
    status is ``no_model``, ``bad_split`` or ``ok``.
    """
    recency_order = "is_latest DESC, held_back, finished_at DESC, experiment_id DESC"
    recency_expr = f"row_number() OVER (ORDER BY {recency_order}) AS recency"
    lookup_id_expr = "explode(if(recency = 1, array(experiment_id, NULL), array(experiment_id))) AS id"
    model_lookup_df = (
        stored_models.selectExpr(
            "experiment_id", "model_name", recency_expr
        ).selectExpr("*", lookup_id_expr)
        # Wrap the id in a struct to make the join null-safe.
        .selectExpr("experiment_id", "model_name", "struct(id) AS asked")
    )
    split_alias_cases = " ".join(
        f"WHEN '{alias}' THEN '{split}'" for alias, split in SPLIT_ALIASES.items()
    )
    unique_requests = requests.dropDuplicates(["request_id"]).selectExpr(
        "request_id",
        "struct(experiment_id AS id) AS asked",
        f"CASE lower(coalesce(split_name, 'validation')) {split_alias_cases} END AS split_name",
        "lot_nos",
        "max_lots",
    )
    status_expr = """CASE
        WHEN experiment_id IS NULL THEN 'no_model'
        WHEN split_name IS NULL THEN 'bad_split'
        ELSE 'ok'
    END AS status"""
    return join_broadcast_or_salted(
        unique_requests, model_lookup_df, ["asked"], "left"
    ).selectExpr(
        "request_id",
        "experiment_id",
        "model_name",
        "split_name",
        status_expr,
        "lot_nos",
        "max_lots",
    )


def select_requested_lots(resolved_requests: DataFrame, lots: DataFrame) -> DataFrame:
    """Return one row per valid request and ``position``, with the lot and its ``base_row_id``."""
    base_row_ids_df = lots.groupBy("split_name", "lot_no").agg(
        *to_columns("min(row_id) AS base_row_id")
    )
    ranked_lots = with_position(base_row_ids_df, ["split_name"], ["base_row_id"])
    valid_requests = resolved_requests.filter("status = 'ok'")
    has_list_expr = "lot_nos IS NOT NULL AND size(lot_nos) > 0"
    listed_df = _select_listed_lots(
        valid_requests.filter(has_list_expr), ranked_lots.drop("position")
    )
    first_n_df = _select_first_n_lots(
        valid_requests.filter(f"NOT ({has_list_expr})"), ranked_lots
    )
    columns = ("request_id", "position", "lot_no", "split_name", "base_row_id")
    columns += ("experiment_id", "model_name")
    return listed_df.select(*columns).union(first_n_df.select(*columns))


def find_rejected_requests(
    resolved_requests: DataFrame, selected_lots: DataFrame
) -> DataFrame:
    """Return requests with no selected lots. ``reason`` is their error status or ``no_lot``."""
    matched_ids_df = selected_lots.filter("position = 1").select("request_id")
    return resolved_requests.join(matched_ids_df, "request_id", "anti").selectExpr(
        "* EXCEPT (status)", "if(status = 'ok', 'no_lot', status) AS reason"
    )


def _select_listed_lots(requests: DataFrame, base_row_ids_df: DataFrame) -> DataFrame:
    """Select the existing lots that each request lists, in list order, up to ``max_lots``.

    Window partitions are bounded because each covers one request's list, which fit in a single row.
    """
    exploded_df = requests.selectExpr(
        "* EXCEPT (lot_nos)", "posexplode(lot_nos) AS (place, lot_no)"
    )
    matched_df = join_salted(exploded_df, base_row_ids_df, ["split_name", "lot_no"])
    return with_rank(matched_df, ["request_id"], "place", "position").filter(
        "max_lots IS NULL OR position <= max_lots"
    )


def _select_first_n_lots(requests: DataFrame, ranked_lots: DataFrame) -> DataFrame:
    """Select each request's first lots, joining on position to avoid matches beyond its limit."""
    split_sizes_df = ranked_lots.groupBy("split_name").count()
    block_positions_expr = f"sequence(start, least(start + {_BLOCK_SIZE - 1}, wanted))"
    positions_df = (
        join_broadcast_or_salted(
            requests.drop("lot_nos"), split_sizes_df, ["split_name"]
        )
        .selectExpr("*", "least(count, max_lots) AS wanted")
        .filter("wanted > 0")
        .selectExpr("*", f"explode(sequence(1L, wanted, {_BLOCK_SIZE})) AS start")
        .repartition("request_id", "start")
        .selectExpr("*", f"explode({block_positions_expr}) AS position")
    )
    return join_salted(positions_df, ranked_lots, ["split_name", "position"])
