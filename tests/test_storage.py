"""Check table storage: lossless round trips, atomic and idempotent commits, and overwrite protection."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from shelfrank import workspace
from shelfrank.jobs.serving import ContextRecommendationTable
from shelfrank.jobs.sheets import SheetTable
from shelfrank.operators.hashing import HashIndex
from shelfrank.settings import HashingConfig
from shelfrank.sources import schemas
from shelfrank.sources.commits import CommitTable, KeyedTable
from shelfrank.sources.feature_store import read_csv, write_csv
from shelfrank.sources.model_store import ModelStore
from tests.support import day, table, collect_tuples

KEY_VALUE_SCHEMA = schemas.build_schema(key=schemas.LONG, value=schemas.TEXT)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a, b ",
        'say "hi"',
        '"',
        "back\\",
        "\\N",
        "null",
        "#x",
        "größe 𝔘",
    ]
    texts += ["two\nlines", "cr\r\nlf"]
    rows = [
        (2**63 - 1 - n, text, [0.1 + 0.2, 1e-300, None][n % 3], day(n / 7))
        for n, text in enumerate(texts)
    ]
    schema = schemas.build_schema(
        id=schemas.LONG, text=schemas.TEXT, rate=schemas.DOUBLE, time=schemas.TIME
    )
    original = table(spark, [*rows, (0, None, None, None)], schema)
    path = str(tmp_path / "table")
    write_csv(original, path)
    assert collect_tuples(read_csv(spark, path, schema)) == collect_tuples(original)
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(original, path)


def test_named_commit_is_idempotent(spark, tmp_path):
    log = CommitTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert collect_tuples(log.read()) == []
    for value, commit_name in [
        ("a", "day 1/2: *"),
        ("b", "day 1/2: *"),
        ("c", None),
        ("c", None),
    ]:
        log.append(table(spark, [(1, value)], KEY_VALUE_SCHEMA), commit_name)
    assert collect_tuples(log.read()) == [(1, "a"), (1, "c"), (1, "c")]
    assert collect_tuples(log.read_change("day 1/2: *")) == [(1, "a")]


def test_incomplete_commit_is_ignored_and_can_be_retried(spark, tmp_path):
    log = CommitTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    log.append(table(spark, [(1, "lost")], KEY_VALUE_SCHEMA), "first")
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_tuples(log.read()) == []
    log.append(table(spark, [(1, "kept")], KEY_VALUE_SCHEMA), "first")
    assert collect_tuples(log.read()) == [(1, "kept")]


@pytest.mark.parametrize("buckets", [1, 3])
def test_upsert_replaces_all_rows_for_key_across_compactions(spark, tmp_path, buckets):
    keyed_table, expected = (
        KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], buckets, compact_after=3
        ),
        [],
    )
    initial_rows = [(1, "a"), (1, "b"), (None, "c"), (2, "d")]
    for rows in (
        initial_rows,
        [(1, "e")],
        [(1, "f"), (1, "g")],
        [],
        [(None, "h"), (3, "i")],
        [(1, "j")],
    ):
        snapshot_df = keyed_table.read()
        rows_before = set(expected)
        keyed_table.upsert(table(spark, rows, KEY_VALUE_SCHEMA))
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert sorted(collect_tuples(keyed_table.read()), key=str) == sorted(
            expected, key=str
        )
        assert set(collect_tuples(snapshot_df)) == rows_before
    assert any(commit.full for commit in keyed_table.history())


def test_single_key_read_and_compaction_touch_only_one_bucket(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], 8).upsert(
        table(spark, [(n, "old") for n in range(200)], KEY_VALUE_SCHEMA)
    )
    reopened = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2
    )
    for value in ("newer", "newest"):
        update_df = table(spark, [(7, value)], KEY_VALUE_SCHEMA)
        reopened.upsert(update_df)
        assert collect_tuples(reopened.read_keys(update_df)) == [(7, value)]
        assert (
            len(
                {
                    Path(path).parent.name
                    for path in reopened.read_keys(update_df).inputFiles()
                }
            )
            == 1
        )
    assert len(list(tmp_path.glob("*-full-*/bucket=*"))) == 1
    assert dict(collect_tuples(reopened.read())) == dict.fromkeys(range(200), "old") | {
        7: "newest"
    }


def test_sheet_export_replaces_only_requested_pairs(spark, tmp_path):
    def export(ranks_by_pair):
        rows = [
            (*pair, rank, 2**62 + rank, *[0.1 + 0.2] * 5, None)
            for pair in ranks_by_pair
            for rank in ranks_by_pair[pair]
        ]
        requests = table(spark, list(ranks_by_pair), "user_id long, anchor_id long")
        sheets.write(requests, table(spark, rows, schemas.CONTEXT_SHEETS))

    sheets = SheetTable(spark, str(tmp_path))
    export({(1, 1): [1, 2], (1, 2): [3, 1, 2], (2, 1): [1]})
    export({(1, 1): [1], (2, 1): []})
    assert collect_tuples(sheets.read(), "user_id", "anchor_id", "rank") == [
        (1, 1, 1),
        (1, 2, 1),
        (1, 2, 2),
        (1, 2, 3),
    ]
    csv_contents = [
        path.read_text()
        for path in (tmp_path / sheets.history()[-1].folder).glob("*.csv")
    ]
    expected_csv = "".join(
        f"1,2,{rank},{2**62 + rank},{'0.30000000000000004,' * 5}\n"
        for rank in (1, 2, 3)
    )
    assert all(
        text.startswith("user_id,anchor_id,rank") for text in csv_contents
    ) and any(expected_csv in text for text in csv_contents)


def test_recommendation_write_replaces_only_requested_pairs(spark, tmp_path):
    def write_recommendations(products_by_pair):
        rows = [
            (*pair, product, 0.0, 0.0, 0.0, rank)
            for pair in products_by_pair
            for rank, product in enumerate(products_by_pair[pair], 1)
        ]
        requests = table(spark, list(products_by_pair), "user_id long, anchor_id long")
        recommendation_table.write(requests, table(spark, rows, schemas.CONTEXT_LISTS))

    recommendation_table = ContextRecommendationTable(spark, str(tmp_path))
    write_recommendations({(1, 1): [5, 6], (1, 2): [7], (2, 1): [8]})
    write_recommendations({(1, 1): [9], (2, 1): []})
    assert collect_tuples(
        recommendation_table.read(), "user_id", "anchor_id", "rank", "product_id"
    ) == [(1, 1, 1, 9), (1, 2, 1, 7)]


def test_write_index_replaces_previous_index(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    new_index = HashIndex.draw(3, HashingConfig(tables=2, bucket_length=0.3, seed=1))
    with pytest.raises(FileNotFoundError):
        store.read_index()
    store.write_index(HashIndex.draw(3))
    store.write_index(new_index)
    assert store.read_index() == new_index


def test_scratch_scope_removes_only_its_own_folders(spark):
    def create_folder():
        return Path(workspace.create_scratch_folder(spark, "test"))

    unscoped_folder = create_folder()
    with workspace.scratch_scope():
        scoped_folders = [
            create_folder(),
            *workspace.run_concurrently(spark, create_folder),
        ]
        assert all(folder.exists() for folder in scoped_folders)
    assert unscoped_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )
    assert str(unscoped_folder.parent) == spark.conf.get("spark.checkpoint.dir")


def test_build_table_keeps_result_and_removes_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpointer = workspace.IterationCheckpointer()
    existing_paths = set(checkpoint_dir.iterdir())

    def run_iterations():
        df = spark.range(3)
        for _ in range(3):
            df = checkpointer.store(df.selectExpr("id + 1 AS id"))
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 2
        return df

    assert collect_tuples(workspace.build_table(spark, run_iterations)) == [
        (3,),
        (4,),
        (5,),
    ]
    assert (
        len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
        and spark.conf.get(workspace.SHUFFLE_CLEANUP_SETTING) == "false"
    )


def test_existing_table_is_rebuilt_only_if_incomplete(spark, tmp_path):
    def build(num_rows):
        return collect_tuples(
            workspace.build_table_if_absent(
                spark, lambda: spark.range(num_rows), str(tmp_path / "work"), "numbers"
            )
        )

    assert build(1) == build(2) == [(0,)]
    next(tmp_path.glob("work/numbers-*/_SUCCESS")).unlink()
    assert build(0) == build(3) == []


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(cluster_session)
