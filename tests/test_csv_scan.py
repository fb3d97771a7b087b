"""Tests for block-parallel CSV reads, checked against a sequential reader. All data is synthetic."""

import csv
import io
import random

import pandas as pd
import pytest

from hearthline.columns import LotLayout, MissingColumnsError
from hearthline.plans import evaluate
from hearthline.sources import csv_files
from hearthline.sources.registry import ModelNotFoundError
from tests import toy
from tests.support import collect_records

TEXT_LAYOUT = LotLayout(excluded=("x", "y", "z"))
CSV_FRAGMENTS = [
    "a",
    "재",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\n\n",
    "\\",
    "#",
    '",\n"',
    "word\n" * 60,
]
KOREAN_HEADERS = {
    name: alias.replace("_", " ")
    for alias, name in csv_files.PLANT_COLUMN_ALIASES.items()
}


def make_edge_case_csv(seed, n_records):
    """Generate CSV with blank lines, literal quotes and multiline fields, some longer than a block."""
    rng = random.Random(seed)

    def random_field():
        if rng.random() < 0.6:
            return rng.choice(["", "7", "plain text", '5" pipe', 'a""b'])
        return (
            '"'
            + "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 3))).replace(
                '"', '""'
            )
            + '"'
        )

    lines = (",".join(random_field() for _ in "xyz") for _ in range(n_records))
    body = "".join(
        line + rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"]) for line in lines
    )
    return "x,y,z\n" + body + "1,2,3\n" * 80 + "no,last,break"


def test_read_csv_handles_reordered_columns_and_multiline_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text('x,"belt\nspeed",y\n1,2,3\n')
    (tmp_path / "2.csv").write_text('"belt\nspeed",y,x\n5,6,4,beyond\n8\n')
    df = csv_files.read_csv(spark, str(tmp_path))
    assert df.columns == ["x", "belt\nspeed", "y"]
    assert collect_records(df) == [(None, 8, None), (1, 2, 3), (4, 5, 6)]


@pytest.mark.parametrize(
    ("text", "message"),
    [('x,y\n1,"open\n2,3\n', "ends inside"), ("x,w\n1,2\n", "differ in w, y")],
)
def test_read_csv_raises_on_truncated_file_or_schema_mismatch(
    spark, tmp_path, text, message
):
    (tmp_path / "1.csv").write_text("x,y\n1,2\n")
    (tmp_path / "2.csv").write_text(text)
    with pytest.raises(ValueError, match=message):
        csv_files.read_csv(spark, str(tmp_path))


def test_lot_position_and_base_row_follow_file_order(spark, tmp_path):
    registry = toy.make_store(spark, tmp_path / "store", toy.TWO_BY_TWO).registry()
    (lots_dir := tmp_path / "lots").mkdir()
    header = "lot_no,defect_rate,a,b,c\n"
    (lots_dir / "1.csv").write_text(header + "A,0,99,859,\n")
    (lots_dir / "2.csv").write_text(
        header + "B,0,101,859,\nA,0,101,861,\n,0,99,861,\nB,0,99,859,\n"
    )
    scored_df = evaluate.score_lot_files(spark, str(lots_dir), registry)
    added_columns = (
        "lot_position",
        "is_base",
        "predicted_defect_rate",
        "baseline_prediction",
    )
    assert collect_records(
        scored_df, "row_no", "file_name", "lot_no", *added_columns
    ) == [
        (1, "1.csv", "A", 1, True, 10, 10),
        (2, "2.csv", "B", 2, True, 20, 20),
        (3, "2.csv", "A", 1, False, 60, 10),
        (4, "2.csv", None, 3, True, 30, 30),
        (5, "2.csv", "B", 2, False, 10, 20),
    ]
    with pytest.raises(ModelNotFoundError):
        evaluate.score_lot_files(spark, str(lots_dir), registry, "other")
    with pytest.raises(MissingColumnsError, match="yield"):
        evaluate.score_lot_files(
            spark, str(lots_dir), registry, layout=LotLayout(label="yield")
        )
