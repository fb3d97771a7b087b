"""Shared schema definitions: sensor channels, derived feature columns and dataset splits."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from hearthline.functions.sql import nan_to_null, quote_identifier

TARGET = "defect_rate"
COUNT_COLUMNS = ("good_qty", "defect_qty", "total_qty")

# Identifier, metadata and label columns of a lot table. Every other column is a feature.
NON_FEATURE_COLUMNS = (
    "row_id",
    "lot_no",
    "split_name",
    "new_split",
    "stratum",
    "fold",
    "start_time",
    "end_time",
    "work_date",
    "last_seen",
    "last_batch",
    *COUNT_COLUMNS,
    TARGET,
)

SPLITS = ("train", "validation", "test")

# Maps each accepted lowercase alias to its canonical split name.
SPLIT_ALIASES = {
    "train": "train",
    "training": "train",
    "val": "validation",
    "validation": "validation",
    "test": "test",
}


@dataclass(frozen=True)
class SensorChannels:
    """The sensor channels of a production line.

    A reading missing a ``required`` channel is invalid. ``optional`` channels may have gaps.
    ``outputs`` are controller outputs, which appear in reports but are not model inputs by default.
    """

    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    outputs: tuple[str, ...] = ()

    @property
    def measured(self) -> tuple[str, ...]:
        """The channels that features are derived from."""
        return self.required + self.optional

    @property
    def every(self) -> tuple[str, ...]:
        """The measured channels and the controller outputs."""
        return self.measured + self.outputs

    @property
    def statistics(self) -> tuple[tuple[str, str], ...]:
        """The (channel, statistic) pair for each feature, in column order."""
        all_stats = ("mean", "std", "max", "min", "range")
        return (
            *((channel, stat) for channel in self.required for stat in all_stats),
            *((channel, stat) for channel in self.optional for stat in ("mean", "std")),
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns of a run profile or a lot table."""
        return tuple(f"{channel}_{stat}" for channel, stat in self.statistics)

    @property
    def settings(self) -> tuple[str, ...]:
        """The features an operator can control: each channel's mean and standard deviation."""
        return tuple(
            f"{channel}_{stat}" for channel in self.measured for stat in ("mean", "std")
        )


def _zone_columns(name: str, count: int) -> tuple[str, ...]:
    return tuple(f"{name}_{zone}" for zone in range(1, count + 1))


QUENCH_TEMPS = _zone_columns("quench_temp", 4)

LINE_CHANNELS = SensorChannels(
    required=(
        *_zone_columns("dryer_temp", 2),
        *QUENCH_TEMPS,
        "quench_cp",
        *_zone_columns("bath_temp", 2),
    ),
    optional=(*_zone_columns("conveyor_temp", 2), "washer"),
    outputs=(*_zone_columns("dryer_op", 2), *_zone_columns("quench_op", 4)),
)


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns; ``missing`` lists all of them."""

    def __init__(self, table_name: str, missing: list[str]):
        super().__init__(f"{table_name} lacks required columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnsError`` unless ``df`` has every column in ``names``."""
    available = set(df.columns)
    missing = [name for name in names if name not in available]
    if missing:
        raise MissingColumnsError(table_name, missing)


def feature_columns(lots: DataFrame) -> list[str]:
    """Return the feature columns of a lot table, which must have lot ID and label columns."""
    require_columns(lots, ("lot_no", TARGET), "the lot table")
    return [name for name in lots.columns if name not in NON_FEATURE_COLUMNS]


@dataclass(frozen=True)
class LotLayout:
    """Column roles in a lot table: the label, the lot ID and the excluded non-feature columns.

    Every other column is a feature. Excluded columns that are absent from the table are ignored.
    """

    label: str = TARGET
    lot: str = "lot_no"
    excluded: Sequence[str] = NON_FEATURE_COLUMNS

    def standardised(self, lots: DataFrame) -> DataFrame:
        """Convert to the standard schema: lot ID in ``lot_no`` and label in ``TARGET``."""
        require_columns(lots, (self.lot, self.label), "the lot table")
        rename_exprs = {
            self.lot: f"string({quote_identifier(self.lot)}) AS lot_no",
            self.label: f"{nan_to_null(self.label)} AS {TARGET}",
        }
        shadowed = {"lot_no", TARGET}.intersection(lots.columns) - set(rename_exprs)
        if conflicts := shadowed - set(self.excluded):
            raise ValueError(
                f"exclude or rename the reserved {', '.join(sorted(conflicts))}"
            )
        selected = (name for name in lots.columns if name not in shadowed)
        return lots.selectExpr(
            *(rename_exprs.get(name, quote_identifier(name)) for name in selected)
        )

    def features(self, lots: DataFrame) -> list[str]:
        """Return the feature columns of a standardised table. All must be numeric or boolean."""
        require_columns(lots, ("lot_no", TARGET), "the lot table")
        non_features = {"row_id", "lot_no", "split_name", TARGET, *self.excluded}
        fields = [field for field in lots.schema if field.name not in non_features]
        non_numeric = [
            f.name
            for f in fields
            if not isinstance(f.dataType, NumericType | BooleanType)
        ]
        if non_numeric:
            raise ValueError(
                f"features must be numbers; exclude {', '.join(non_numeric)}"
            )
        return [field.name for field in fields]


def normalize_split_name(name: str) -> str:
    """Return the canonical split name, ignoring case: ``'VAL'`` becomes ``'validation'``."""
    if name.lower() not in SPLIT_ALIASES:
        raise ValueError(
            f"unknown split {name!r}; expected one of {', '.join(SPLIT_ALIASES)}"
        )
    return SPLIT_ALIASES[name.lower()]
