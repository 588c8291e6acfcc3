"""Feed checks, ingest and merge against their check SQL and round trips."""

import pytest
from pyspark.sql import functions as F

from mixcast.operators.tables import overwrite_table
from mixcast.plans import feed
from mixcast.session import run_dir
from mixcast.sources.tables import table_path
from tests.helpers import assert_same_rows, data_dir, run_sql, spark_rows

CASES = [
    (feed.pitch_quarantine, feed.PITCH_QUARANTINE_SQL),
    (feed.pitch_ingest, feed.PITCH_INGEST_SQL),
    (feed.pitch_code_profile, feed.PITCH_CODE_PROFILE_SQL),
    (feed.missing_label_rate, feed.MISSING_LABEL_RATE_SQL),
    (feed.feed_duplicate_report, feed.FEED_DUPLICATE_REPORT_SQL),
    (feed.late_arrival_report, feed.LATE_ARRIVAL_REPORT_SQL),
    (feed.orphan_pitches, feed.ORPHAN_PITCHES_SQL),
    (feed.pitch_feed_merge, feed.PITCH_FEED_MERGE_SQL),
    (feed.deduped_season_features, feed.DEDUPED_SEASON_FEATURES_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, tables, query, sql):
    tables_dir = data_dir(tables)
    actual = spark_rows(query(spark, tables_dir))
    expected = run_sql(tables_dir, sql)
    assert_same_rows(actual, expected)


def test_curated_and_quarantine_add_up_to_the_input_and_rerun_replaces(spark, tmp_path):
    src = table_path(data_dir("odd"), "pitches")
    out = str(tmp_path / "ingest")
    curated, quarantine = feed.ingest_pitches(spark, src, out)
    total = spark.read.parquet(src).count()
    assert curated.count() + quarantine.count() == total
    curated, quarantine = feed.ingest_pitches(spark, src, out)
    assert curated.count() + quarantine.count() == total


def test_ingest_fails_on_a_type_mismatch(spark, tmp_path):
    bad = str(tmp_path / "bad.parquet")
    spark.createDataFrame([("x", "Doe, Al")], "batter_id string, player_name string").write.parquet(bad)
    with pytest.raises(Exception):
        feed.ingest_pitches(spark, bad, str(tmp_path / "out"))


def test_merge_in_any_batch_order_and_replay_gives_one_row_per_key(spark, tmp_path):
    pitches = spark.read.parquet(table_path(data_dir("odd"), "pitches"))
    early = pitches.filter(F.col("loaded_at") < "2022-07-01")
    late = pitches.filter(F.col("loaded_at") >= "2022-07-01")
    a = str(tmp_path / "a")
    feed.merge_feed(spark, late, a)
    feed.merge_feed(spark, early, a)
    merged = feed.merge_feed(spark, late, a)  # replayed batch
    expected = run_sql(data_dir("odd"), feed.PITCH_FEED_MERGE_SQL)
    assert_same_rows(spark_rows(merged), expected)


def test_sampled_mix_is_close_to_the_exact_pooled_mix(spark):
    tables = data_dir("sf0.1")
    got = feed.sampled_league_mix(spark, tables).toPandas()
    exact = run_sql(
        tables,
        f"""SELECT game_year, {feed.GROUP_CASE} AS pitch_group, count(*) / sum(count(*)) OVER (PARTITION BY game_year) AS share
            FROM pitches WHERE pitch_type IN ({feed.MAPPED_CODES}) GROUP BY 1, 2""",
    )
    m = got.merge(exact, on=["game_year", "pitch_group"], suffixes=("", "_exact"))
    assert len(m) == len(exact) == len(got)
    assert (abs(m["share"] - m["share_exact"]) <= 0.01).all()
    sums = got.groupby("game_year")["share"].sum()
    assert (abs(sums - 1) < 1e-9).all()
    assert (got["sampled_rows"] < 200_000).all()


def test_latest_delivery_combines_before_its_one_shuffle_by_key(spark):
    from mixcast.operators.merge import latest_delivery
    from mixcast.sources.tables import read_table
    from tests.helpers import plan_text

    plan = plan_text(latest_delivery(read_table(spark, data_dir("sf0.001"), "pitches")), "simple")
    assert plan.count("Exchange ") == 1
    assert "Exchange hashpartitioning(game_pk#" in plan
    below_exchange = plan[plan.index("Exchange ") :]
    assert "partial_min(" in below_exchange


# Made-up feed rows: key (1, 1, 1) is hot (many exact copies), key (1, 1, 2)
# has a tie on the latest loaded_at with a null and a non-null code, and key
# (2, 1, 1) has a null loaded_at beside a real one.
_ROWS = (
    [(1, 1, 1, "2022-05-02 10:00:00", "FF", 95.0)] * 40
    + [(1, 1, 1, "2022-05-01 10:00:00", "SL", 85.0)] * 7
    + [
        (1, 1, 2, "2022-05-03 00:00:00", "CH", None),
        (1, 1, 2, "2022-05-03 00:00:00", None, 80.0),
        (1, 1, 2, "2022-05-03 00:00:00", "CH", 79.0),
        (1, 1, 2, "2022-05-01 00:00:00", "FF", 99.0),
        (2, 1, 1, None, "FF", 90.0),
        (2, 1, 1, "2022-04-01 00:00:00", "CU", 75.0),
        (2, 1, 1, "2022-04-01 00:00:00", "CU", 75.0),
    ]
)
_COLUMNS = ["game_pk", "at_bat_number", "pitch_number", "loaded_at", "pitch_type", "release_speed"]


def _made_up_feed(spark):
    df = spark.createDataFrame(_ROWS, _COLUMNS)
    return df.withColumn("loaded_at", F.col("loaded_at").cast("timestamp")).repartition(4)


def _latest_by_sorting(rows):
    """Per key, sort all rows (newest first, missing last; then other columns ascending, nulls first)."""
    by_key = {}
    for r in rows:
        by_key.setdefault(r[:3], []).append(r)

    def order(r):
        newest = (r[3] is None, "" if r[3] is None else "".join(chr(255 - ord(ch)) for ch in r[3]))
        return newest + tuple((v is not None, v if v is not None else 0) for v in r[4:])

    return sorted(min(group, key=order) for group in by_key.values())


def test_latest_delivery_matches_a_full_sort_per_key(spark):
    from mixcast.operators.merge import latest_delivery

    got = latest_delivery(_made_up_feed(spark), ("game_pk", "at_bat_number", "pitch_number"))
    rows = sorted(
        (r.game_pk, r.at_bat_number, r.pitch_number, None if r.loaded_at is None else str(r.loaded_at),
         r.pitch_type, r.release_speed)
        for r in got.collect()
    )
    assert got.columns == _COLUMNS
    assert rows == _latest_by_sorting(_ROWS)
    assert rows[1][4] is None  # the tie on (1, 1, 2) keeps the null code, as nulls sort first


def test_duplicate_report_counts_copies_versions_and_codes(spark):
    from mixcast.operators.quality import duplicate_report

    feed_rows = _made_up_feed(spark).withColumn("game_year", F.lit(2022))
    key = ("game_pk", "at_bat_number", "pitch_number")
    got = duplicate_report(feed_rows, "game_year", key).collect()
    versions = {}
    for r in _ROWS:
        versions.setdefault(r[:3], set()).add(r)
    codes = {k: {v[4] for v in vs} for k, vs in versions.items()}
    assert [tuple(r) for r in got] == [
        (
            2022,
            len(_ROWS),
            len(versions),
            len(_ROWS) - sum(len(v) for v in versions.values()),
            sum(len(v) > 1 for v in versions.values()),
            sum(len(c) > 1 for c in codes.values()),
        )
    ]


def test_merged_table_writes_one_file_per_small_date_partition(spark, tmp_path):
    import glob

    table = str(tmp_path / "merged")
    feed.merge_feed(spark, spark.read.parquet(table_path(data_dir("sf0.001"), "pitches")), table)
    folders = glob.glob(f"{table}/game_year=*/game_date=*")
    assert folders
    assert all(len(glob.glob(f"{d}/*.parquet")) == 1 for d in folders)


def test_small_seasons_are_sampled_whole(spark):
    rows = [(2022, "FF")] * 27 + [(2022, "SL")] * 15 + [(2022, "CH")] * 8 + [(2022, None)]
    got = feed.sampled_pooled_mix(spark.createDataFrame(rows, "game_year int, pitch_type string")).collect()
    assert {(r["pitch_group"], r["share"], r["sampled_rows"]) for r in got} == {("fb", 0.54, 50), ("bb", 0.3, 50), ("os", 0.16, 50)}


def test_one_read_and_no_wide_rows(spark):
    from mixcast.plans import panel
    from tests.helpers import plan_text

    tables = data_dir("sf0.001")
    assert " des#" not in plan_text(feed.deduped_season_features(spark, tables), "simple")
    assert "des:string" not in plan_text(feed.deduped_season_features(spark, tables), "simple")
    for query in (feed.sampled_league_mix, panel.targets_missing_latest):
        assert plan_text(query(spark, tables), "simple").count("pitches.parquet") == 1


def test_a_sample_of_files_is_enough_in_repeated_draws(spark):
    """400 small files, each of a few days, so that rows of one file are alike."""
    from mixcast.session import run_dir
    from mixcast.sources.tables import read_pitches

    path = run_dir(spark, "sample-test")
    feed._pitches(spark, data_dir("sf0.1")).drop("des").withColumn("des", F.lit(None).cast("string")).repartitionByRange(400, "game_date").write.parquet(path)
    exact = {(r.game_year, r.pitch_group): r for r in feed.block_sampled_mix(spark, path, least_files=1000).collect()}
    assert sum(r.sampled_rows for r in exact.values()) == 3 * read_pitches(spark, path).where(F.col("pitch_type").isin(*feed.PITCH_MIX.all_codes)).count()
    fewer = 0
    for seed in range(4):
        got = feed.block_sampled_mix(spark, path, abs_error=0.02, seed=seed).collect()
        assert {(r.game_year, r.pitch_group) for r in got} == set(exact)
        assert all(abs(r.share - exact[r.game_year, r.pitch_group].share) <= 0.02 for r in got)
        fewer += sum(r.sampled_rows for r in got) < 0.6 * sum(r.sampled_rows for r in exact.values())
    assert fewer == 4


def test_partitioned_write_does_not_sort_a_task_s_rows(spark, monkeypatch):
    """Rows go to the open files of their partitions; the session's own setting is back afterwards."""
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(setting), type(spark.range(0).write).parquet

    def noting(self, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(0).write), "parquet", noting)
    out = run_dir(spark, "overwrite-test")
    rows = spark.range(100).selectExpr("id", "id % 7 AS part")
    overwrite_table(rows, out, ("part",))
    assert seen[0] >= 7 and spark.conf.get(setting) == before
    assert sorted(map(tuple, spark.read.parquet(out).select("id", "part").collect())) == [(i, i % 7) for i in range(100)]


def test_only_pitches_delivered_again_are_merged_by_key(spark, tmp_path, monkeypatch):
    """Made-up feed: 500 pitches that were delivered once beside those with copies and later deliveries."""
    from mixcast.operators import merge
    from mixcast.operators.tables import upsert_by_key

    key, seen, latest = ("game_pk", "at_bat_number", "pitch_number"), [], merge.latest_delivery

    def noting(rows, *args):
        seen.append(rows.count())
        return latest(rows, *args)

    monkeypatch.setattr(merge, "latest_delivery", noting)
    single = spark.range(500).selectExpr("id + 10 AS game_pk", "1L AS at_bat_number", "1L AS pitch_number", "timestamp'2022-06-01' AS loaded_at", "'FF' AS pitch_type", "90D AS release_speed")
    upsert_by_key(spark, _made_up_feed(spark).union(single), str(tmp_path / "table"), key=key, partition_by=("at_bat_number",))
    stored = spark.read.parquet(str(tmp_path / "table")).select(*_COLUMNS)
    assert seen == [len(_ROWS)]
    assert stored.where("game_pk >= 10").exceptAll(single).count() == 0 and stored.count() == 503
    rows = [(*r[:3], None if r[3] is None else str(r[3]), *r[4:]) for r in stored.where("game_pk < 10").orderBy(*key).collect()]
    assert rows == _latest_by_sorting(_ROWS)
