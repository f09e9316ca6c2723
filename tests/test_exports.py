"""Tests that exports load unchanged. All input files, including malformed ones, are synthetic."""

from datetime import datetime

import pytest

from tests.builders import make_dataframe
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, physical_plan
from wagerlake import Period, Sportsbook
from wagerlake.plans.load import load_audit, load_export
from wagerlake.sources import csv_files
from wagerlake.sources.csv_files import write_csv
from wagerlake.sources.exports import read_export
from wagerlake.sources.schema import BETS, COMPETITIONS, SPORTS, TABLES


@pytest.fixture(params=["whole files", "split files"])
def any_file_size(request, monkeypatch, settings):
    """Run the test with both whole-file reads and the split reads used for very large files."""
    if request.param == "split files":
        monkeypatch.setattr(csv_files, "MAX_BYTES_PER_TASK", 0)
        settings({"spark.sql.files.maxPartitionBytes": "4000"})


def test_csv_round_trip_preserves_every_table(spark, odd_dir, warehouse, tmp_path):
    sportsbook = Sportsbook.from_parquet(spark, odd_dir)
    for name, spec in TABLES.items():
        write_csv(
            sportsbook.table(name).select(*reversed(spec.columns)),
            f"{tmp_path}/{name}.csv",
        )
    assert load_export(warehouse, str(tmp_path)) == list(TABLES)
    for name in TABLES:
        loaded_df = warehouse.sportsbook().table(name)
        assert loaded_df.dtypes == sportsbook.table(name).dtypes
        assert_rows_equal(loaded_df, sportsbook.table(name).collect())


@pytest.mark.parametrize(
    "bets_in, month",
    [(Sportsbook.placed_in, "placed_month"), (Sportsbook.settled_in, "settled_month")],
)
def test_period_filter_prunes_month_partitions(
    spark, odd_dir, warehouse, bets_in, month
):
    load_export(warehouse, odd_dir)
    period = Period.trailing(datetime(2024, 6, 1), 58)
    bets_df = bets_in(warehouse.sportsbook(), period)
    assert f"PartitionFilters: [isnotnull({month}" in physical_plan(bets_df)
    assert_rows_equal(
        bets_df, bets_in(Sportsbook.from_parquet(spark, odd_dir), period).collect()
    )


def test_edge_case_text_round_trips_in_first_and_last_columns(
    spark, tmp_path, any_file_size
):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "\t",
        "\n",
        "\r",
        '""',
        '"quoted"',
        '\\"',
        ",",
        "x" * 100_000,
    ]
    texts += ['a "quoted"\n\nparagraph\n' * 500, *EDGE_CASE_TEXTS * 30]
    df = make_dataframe(spark, SPORTS, [{"name": text, "slug": text} for text in texts])
    write_csv(
        df.select("name", "sport_id", "slug").coalesce(2), f"{tmp_path}/sports.csv"
    )
    assert_rows_equal(
        read_export(spark, f"{tmp_path}/sports.csv", SPORTS), df.collect()
    )


def test_columns_resolve_by_name_and_missing_values_become_null(
    spark, tmp_path, any_file_size
):
    path = tmp_path / "competitions.csv"
    path.write_bytes(b'name,extra,Competition_ID,sport_id\r\n"",x,1,\r\nCup,y,2,7\r\n')
    assert_rows_equal(
        read_export(spark, str(path), COMPETITIONS),
        [(1, None, None, None), (2, 7, "Cup", None)],
    )


def test_read_fails_on_type_mismatch(spark, tmp_path):
    path = tmp_path / "sports.csv"
    path.write_text("sport_id,name,slug\none,Bandy,bandy\n")
    with pytest.raises(Exception, match="sports.sport_id is no bigint: one"):
        read_export(spark, str(path), SPORTS).collect()


def test_each_file_uses_its_own_header_without_dropping_rows(
    spark, tmp_path, any_file_size
):
    csv_dir = tmp_path / "sports.csv"
    csv_dir.mkdir()
    (csv_dir / "1").write_text(
        'slug,name,sport_id\nslug,Real row,1\nb,"two\nlines",2\n'
    )
    (csv_dir / "2").write_text(
        'sport_id,slug,name\n3,5" nail,"c\nd"\n4,6" nail,7"\n5,e,f\n'
    )
    assert_rows_equal(
        read_export(spark, str(csv_dir), SPORTS),
        [
            (1, "Real row", "slug"),
            (2, "two\nlines", "b"),
            (3, "c\nd", '5" nail'),
            (4, '7"', '6" nail'),
            (5, "f", "e"),
        ],
    )


def test_large_multiline_csv_is_read_in_splits(spark, tmp_path, monkeypatch, settings):
    monkeypatch.setattr(csv_files, "MAX_BYTES_PER_TASK", 4000)
    settings({"spark.sql.files.maxPartitionBytes": "4000"})
    names = [
        f"dos\r\n{n},like,a row" if n < 600 or n % 700 == 0 else "x"
        for n in range(3000)
    ]
    path = tmp_path / "sports.csv"
    fields = (f'"{name}"' if "\n" in name else name for name in names)
    path.write_text(
        "sport_id,name\n" + "".join(f"{n},{text}\n" for n, text in enumerate(fields))
    )
    df = read_export(spark, str(path), SPORTS)
    assert len(df.inputFiles()) >= 7
    assert_rows_equal(df.drop("slug"), enumerate(names))


@pytest.mark.parametrize(
    "column, text",
    [
        ("stake", "10.005"),
        ("stake", "0.004"),
        ("placed_ts", "2024"),
        ("placed_ts", "2024-01-01 10:00:00-05:00"),
        ("placed_ts", "2024-01-01 10:00:00.1234567"),
    ],
)
def test_read_fails_on_lossy_cast(spark, tmp_path, column, text):
    path = tmp_path / "bets.csv"
    path.write_text(f"bet_id,potential_payout,{column}\n1,2.500,{text}\n")
    with pytest.raises(Exception, match=f"bets.{column} is no "):
        read_export(spark, str(path), BETS).collect()


def test_reload_overwrites_tables_and_skips_missing_files(warehouse, tmp_path, caplog):
    (tmp_path / "sports.csv").write_text(
        "sport_id,name,slug\n1,Old,old\n2,Older,older\n"
    )
    load_export(warehouse, str(tmp_path))
    (tmp_path / "sports.csv").write_text(
        "sport_id,name,slug\n3,Échecs,\n", encoding="utf-8"
    )
    (tmp_path / "events.csv").write_text("event_id\n")

    audit_df = load_audit(warehouse, load_export(warehouse, str(tmp_path)))

    assert_rows_equal(
        audit_df.where("loaded"),
        [("sports", True, 1, 1, 6), ("sport_events", True, 0, 0, 0)],
    )
    assert audit_df.where("NOT loaded AND row_count IS NULL").count() == 9
    assert "Skipping bets" in caplog.text
