"""End-to-end tests for the CLI commands as invoked by a scheduler."""

import json
from datetime import datetime

from lakepub import cli
from lakepub.fetch.replies import ReplayHttpClient
from lakepub.runtime import create_local_dataframe
from lakepub.serving.publishing import read_alias
from lakepub.serving.stores import FolderStore
from lakepub.storage.queue import SnapshotQueue
from tests.builders import write_lake
from tests.compare import assert_rows_equal


def run(command, *extra_args):
    return cli.main([*command.split(), *extra_args])


def test_prepare_publish_rollback_and_expiry_end_to_end(spark, tmp_path):
    lake = tmp_path / "lake"
    cache = tmp_path / "cache"
    queue = tmp_path / "bucket/queues/items"
    prepare_cmd = (
        f"prepare --job-name items --input {lake} --cache {cache} --queue {queue}"
    )
    target_args = f"--store {tmp_path} --namespace serving"
    publish_cmd = f"publish --queue {queue} {target_args} --alias items --keys item_key end_month --create"
    store = FolderStore(spark, f"{tmp_path}/serving")

    assert run(prepare_cmd) == run(publish_cmd) == 1
    for item_key in (1, 2):
        write_lake(spark, lake, {"item_key": item_key})
        assert run(f"refresh-cache --input {lake} --cache {cache}") == 0
        assert (
            run(f"{prepare_cmd} --run-time 2024-01-01T0{item_key}:30")
            == run(publish_cmd)
            == 0
        )
        assert read_alias(store, "items").count() == item_key

    assert run(f"rollback {target_args} --alias items") == 0
    assert run(f"rollback {target_args} --alias unknown") == 1
    assert (
        run(
            f"load --queue {queue} {target_args} --table copy --keys item_key --mode upsert"
        )
        == 0
    )
    assert (read_alias(store, "items").count(), store.read("copy").count()) == (1, 2)

    assert run(f"list --bucket {tmp_path}/bucket --output {tmp_path}/listing") == 0
    assert (
        run(
            f"plan-expiry --listing {tmp_path}/listing --keep 1 --output {tmp_path}/plan"
        )
        == 0
    )
    expired_snapshots = (
        spark.read.parquet(f"{tmp_path}/plan").select("snapshot_name").distinct()
    )
    assert_rows_equal(expired_snapshots, [("20240101-013000.parquet",)])

    assert run(f"list --bucket {cache} --output {tmp_path}/versions") == 0
    path_args = f"--listing {tmp_path}/versions --output {tmp_path}/replaced"
    assert run(f"plan-version-expiry {path_args} --replaced-before 9999-01-01") == 0
    assert (
        spark.read.parquet(f"{tmp_path}/replaced").filter("delete_wave = 1").count()
        == 1
    )


def test_publish_all_reads_aliases_from_file(spark, tmp_path):
    SnapshotQueue(spark, f"{tmp_path}/busy").write(spark.range(2), datetime(2024, 1, 1))
    aliases = {
        name: {"queue": f"{tmp_path}/{name}", "keys": ["id"]}
        for name in ("idle", "busy")
    }
    (tmp_path / "aliases.json").write_text(json.dumps(aliases))
    target_args = f"--store {tmp_path} --namespace serving"
    assert run(f"publish-all --aliases {tmp_path}/aliases.json {target_args}") == 0
    assert_rows_equal(
        read_alias(FolderStore(spark, f"{tmp_path}/serving"), "busy"), spark.range(2)
    )


def test_fetch_reports_invalid_url_without_failing(spark, tmp_path):
    create_local_dataframe(spark, [("no-scheme",)], "url string").write.parquet(
        f"{tmp_path}/in"
    )
    path_args = (
        f"--requests {tmp_path}/in --replies {tmp_path}/replies --output {tmp_path}/out"
    )
    assert run(f"fetch {path_args}") == 0
    assert spark.read.parquet(f"{tmp_path}/out").first().error_code == "requests_500"


def test_stream_and_query_commands(spark, tmp_path):
    lake = write_lake(spark, tmp_path / "lake_records.parquet", {}, {"deleted": 1})
    assert (
        run(
            f"stream cleanse --input {lake} --table {tmp_path}/a --progress {tmp_path}/p"
        )
        == 0
    )
    assert (
        run(f"query sources.cleanse_source --data-dir {tmp_path} --output {tmp_path}/b")
        == 0
    )
    assert (
        run(f"query sources.unknown --data-dir {tmp_path} --output {tmp_path}/c") == 1
    )
    stream_output, query_output = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in "ab"
    )
    assert stream_output.count() == 1
    assert_rows_equal(stream_output, query_output)

    missing_lake_args = f"--input {tmp_path}/absent --cache {tmp_path}/a"
    assert (
        run(f"prepare --job-name items {missing_lake_args} --queue {tmp_path}/queue")
        == 0
    )
    assert SnapshotQueue(spark, f"{tmp_path}/queue").read().count() == 1
    assert run(f"refresh-cache --input {lake} --cache {tmp_path}/a") == 1


def test_publish_and_rollback_with_existing_pointer_table(spark, tmp_path):
    store = FolderStore(spark, f"{tmp_path}/serving")
    store.overwrite(
        "current",
        create_local_dataframe(
            spark, [("items", "a", "b")], "k string, l string, s string"
        ),
    )
    store.overwrite("a", spark.range(1))
    SnapshotQueue(spark, f"{tmp_path}/queue").write(
        spark.range(2), datetime(2024, 1, 1)
    )
    target_args = f"--store {tmp_path} --namespace serving --alias items"
    target_args += " --pointer-table current --pointer-columns k l s"
    assert run(f"publish --queue {tmp_path}/queue {target_args} --keys id") == 0
    assert (
        store.read("current").collect() == [("items", "b", "a")]
        and store.read("b").count() == 2
    )
    assert run(f"rollback {target_args}") == 0
    assert store.read("current").collect() == [("items", "a", "b")]


def test_publish_query_validates_sql_before_committing(spark, tmp_path):
    lake = write_lake(
        spark, tmp_path / "lake", {"item_key": 1}, {"item_key": 2, "deleted": 1}
    )
    spark.range(5).write.parquet(f"{tmp_path}/ids")
    command = f"publish-query --job-name mine --input {lake} --table ids {tmp_path}/ids --keys id"
    command += f" --queue {tmp_path}/queue --store {tmp_path} --namespace serving --alias mine --sql"
    for invalid_sql in (
        "SELEC 1",
        "SELECT id FROM cohort",
        "SELECT kind FROM cohort",
        "DROP TABLE ids",
    ):
        assert run(command, invalid_sql) == 1
    assert not (tmp_path / "queue").exists()
    assert (
        run(
            command,
            "SELECT id, '{x}' AS note FROM cohort JOIN ids ON id = item_key -- mine;",
        )
        == 0
    )
    assert_rows_equal(
        read_alias(FolderStore(spark, f"{tmp_path}/serving"), "mine"), [(1, "{x}")]
    )


def test_publish_fetched_requires_valid_credentials(
    spark, tmp_path, monkeypatch, caplog
):
    def make_http_client(timeout, auth=None):
        responses = [("u", 1, 503, 1, None), ("u", 2, 200, 1, b" null")]
        schema = "url string, attempt int, http_status int, wait_ms int, body binary"
        return ReplayHttpClient(
            create_local_dataframe(spark, responses, schema),
            timeout,
            auth,
            ("me", "hush-hush"),
        )

    monkeypatch.setattr(cli, "NetworkReplies", make_http_client)
    request_rows = [
        (1, 7, "u"),
        (2, 7, "u"),
        (3, 7, "silent"),
        (4, None, "u"),
        (5, 8, None),
    ]
    create_local_dataframe(
        spark, request_rows, "request_id long, item_key long, url string"
    ).write.parquet(f"{tmp_path}/in")
    command = (
        f"publish-fetched --requests {tmp_path}/in --wait 0 --queue {tmp_path}/queue"
    )
    command += f" --store {tmp_path} --namespace serving --alias offers --replies {tmp_path}/replies"
    store = FolderStore(spark, f"{tmp_path}/serving")
    assert run(f"{command}-1") == 0 and read_alias(store, "offers").isEmpty()
    assert run(f"{command}-2 --user me") == 1
    # Dummy password used only in this test.
    monkeypatch.setenv("LAKEPUB_HTTP_PASSWORD", "hush-hush")
    assert run(f"{command}-2 --user me") == 0
    assert_rows_equal(read_alias(store, "offers"), [(7, 2, 2, " null")])
    assert "gave no JSON document: 1;" in caplog.text and "hush" not in caplog.text
