"""Compare the ZIP archive jobs against the sequential reference implementation."""

import shutil
from collections import Counter, defaultdict
from operator import itemgetter

import pytest
from pressbox.plans import loads, streams
from pressbox.schemas import FEED_ARCHIVES, GAME, STORED_TABLES
from pressbox.sources import layouts
from tests.support import awkward, one_by_one
from tests.support.frames import (
    assert_same_rows,
    query_duckdb,
    read_rows,
    collect_dicts,
)

CONTROL_TOTALS_SQL = """
    SELECT gamepk, max(gamedate) AS gamedate, max(awayteamscore) AS awayteamscore,
        max(hometeamscore) AS hometeamscore, count(inning) AS half_innings,
        coalesce(sum(runs), 0)::BIGINT AS line_runs, min(battingteam_score_diff) AS lowest_diff,
        count(runnerid) AS runner_rows, count(*) FILTER (is_out) AS outs
    FROM (FROM game UNION ALL BY NAME FROM linescore UNION ALL BY NAME FROM runner_play)
    GROUP BY gamepk
"""
MERGE_TOTALS_SQL = """
    SELECT gamepk, max(gamedate) AS gamedate, max(awayteamscore) AS awayteamscore,
        max(hometeamscore) AS hometeamscore, count(inning) AS half_innings,
        coalesce(sum(runs), 0)::BIGINT AS line_runs, count(runnerid) AS runner_rows,
        count(*) FILTER (eventtype = 'single') AS singles, count(DISTINCT playid) AS play_ids
    FROM (FROM game UNION ALL BY NAME FROM linescore UNION ALL BY NAME FROM runner_play)
    GROUP BY gamepk
"""


@pytest.fixture(scope="module")
def members(awkward_dir):
    return list(one_by_one.read_archive_members(awkward_dir))


@pytest.fixture(scope="module")
def loaded_dir(awkward_dir, tmp_path_factory):
    """Return a directory with the expected contents of the three tables after all loads."""
    folder = tmp_path_factory.mktemp("loaded")
    tables, _ = one_by_one.load(awkward_dir)
    for spec in STORED_TABLES:
        assert len(tables[spec.name]) > len(read_rows(awkward_dir, spec.name))
        awkward.write_table(folder, spec, tables[spec.name])
    return folder


def well_formed_records(members, feed, parse):
    for member in members:
        try:
            records = parse(member.content) if member.feed == feed else []
        except ValueError:
            continue
        for row_no, record in enumerate(records, start=1):
            yield member.origin | {"row_no": row_no} | record


def test_members_are_listed_and_ranked_by_arrival(spark, awkward_dir, members):
    ranks = iter(range(1, len(members) + 1))
    expected = [
        member.origin
        | {
            "member_name": member.name,
            "size_bytes": None if member.content is None else len(member.content),
            "feed": member.feed,
            "file_rank": next(ranks) if member.feed else None,
        }
        for member in members
    ]
    assert_same_rows(collect_dicts(loads.archive_members(spark, awkward_dir)), expected)


def test_games_csv_columns_are_mapped_by_position(spark, awkward_dir, members):
    expected = list(well_formed_records(members, "games", one_by_one.game_records))
    for row in expected:
        row["num_bad_values"] = 0
        for name, dtype in GAME.columns.items():
            try:
                row[name] = one_by_one.cast_field(row[name], dtype)
            except ValueError:
                row |= {name: None, "num_bad_values": row["num_bad_values"] + 1}
    assert_same_rows(collect_dicts(loads.read_games_csv(spark, awkward_dir)), expected)


@pytest.mark.parametrize(
    ("job", "layout"),
    [
        (loads.read_linescores_csv, layouts.LINESCORES),
        (loads.read_runners_csv, layouts.RUNNERS),
    ],
)
def test_raw_csv_columns_are_mapped_by_header(spark, awkward_dir, members, job, layout):
    expected = well_formed_records(
        members, layout.feed, lambda content: one_by_one.parse_records(content, layout)
    )
    assert_same_rows(collect_dicts(job(spark, awkward_dir)), list(expected))


def test_validation_flags_exactly_the_invalid_files(spark, awkward_dir, members):
    invalid_files = []
    for member in filter(lambda member: member.feed, members):
        try:
            one_by_one.FEED_READERS[member.feed](member.content)
        except ValueError:
            invalid_files.append(member.origin)
    errors_df = loads.archive_record_problems(spark, awkward_dir)
    assert_same_rows(
        collect_dicts(errors_df.select("archive_id", "member_no").distinct()),
        invalid_files,
    )


def test_header_drift(spark, awkward_dir, members):
    arrivals = defaultdict(list)
    for layout in (layouts.LINESCORES, layouts.RUNNERS):
        for member in members:
            if (
                member.feed == layout.feed
                and member.content.strip()
                and 0xFF not in member.content
            ):
                header = tuple(one_by_one.parse_csv(member.content)[0])
                arrivals[layout, header].append(member.arrived_at)
    expected = []
    for (layout, header), timestamps in arrivals.items():
        columns = {name.lower() for name in header}
        expected.append(
            {
                "feed": layout.feed,
                "header": ",".join(header),
                "unknown_columns": ",".join(sorted(columns - set(layout.fields))),
                "missing_columns": ",".join(sorted(set(layout.fields) - columns)),
                "is_loadable": set(layout.required) <= columns <= set(layout.fields),
                "num_members": len(timestamps),
                "first_arrival": min(timestamps),
                "last_arrival": max(timestamps),
            }
        )
    assert_same_rows(collect_dicts(loads.header_drift(spark, awkward_dir)), expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_load_report(spark, request, tables):
    folder = request.getfixturevalue(tables)
    report = collect_dicts(loads.load_report(spark, folder))
    for row in report:
        assert (row.pop("error") is not None) == (row["status"] == "rejected")
    assert Counter(row["status"] for row in report).keys() == {
        "loaded",
        "rejected",
        "skipped",
    }
    assert_same_rows(report, one_by_one.load(folder)[1])


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loads.load_games, "game"),
        (loads.load_linescores, "linescore"),
        (loads.load_runner_plays, "runner_play"),
    ],
)
@pytest.mark.parametrize("members_count_as", ["small", "large"])
def test_load_matches_reference(
    spark, awkward_dir, loaded_dir, monkeypatch, job, table, members_count_as
):
    if members_count_as == "large":
        monkeypatch.setattr("pressbox.sources.zip_io.CHUNK_BYTES", 50)
        monkeypatch.setattr("pressbox.sources.archives.LARGE_MEMBER_BYTES", 350)
    assert_same_rows(
        collect_dicts(job(spark, awkward_dir)), read_rows(loaded_dir, table)
    )


@pytest.mark.parametrize(
    "job", [loads.resume_interrupted_load, streams.stream_archive_ingest]
)
def test_incremental_load_matches_full_load(spark, awkward_dir, loaded_dir, job):
    assert_same_rows(
        collect_dicts(job(spark, awkward_dir)),
        query_duckdb(loaded_dir, CONTROL_TOTALS_SQL),
    )


def test_rollback_matches_load_without_invalid_archives(
    spark, awkward_dir, loaded_dir, tmp_path
):
    report = one_by_one.load(awkward_dir)[1]
    invalid_ids = {
        file["archive_id"] for file in report if file["status"] == "rejected"
    }
    shutil.copytree(awkward_dir, tmp_path, dirs_exist_ok=True)
    archives = read_rows(awkward_dir, FEED_ARCHIVES.name)
    valid_archives = [
        archive for archive in archives if archive["archive_id"] not in invalid_ids
    ]
    awkward.write_table(tmp_path, FEED_ARCHIVES, valid_archives)
    expected_tables, _ = one_by_one.load(tmp_path)

    change_counts = defaultdict(Counter)
    for spec in STORED_TABLES:
        rows_after = {
            itemgetter(*spec.key)(row): row for row in expected_tables[spec.name]
        }
        for row in read_rows(loaded_dir, spec.name):
            new_row = rows_after.get(itemgetter(*spec.key)(row))
            change_counts[spec.name, row["gamepk"]].update(
                rows_before=1,
                rows_removed=int(not new_row),
                rows_changed=int(new_row not in (None, row)),
            )
    expected = [
        {"table_name": name, "gamepk": gamepk, **counts}
        for (name, gamepk), counts in change_counts.items()
        if counts["rows_removed"] or counts["rows_changed"]
    ]
    assert expected
    assert_same_rows(
        collect_dicts(loads.withdraw_deliveries(spark, awkward_dir)), expected
    )


def test_database_merge_preserves_newer_games_and_existing_facts(
    spark, awkward_dir, tmp_path
):
    shutil.copytree(awkward_dir, tmp_path, dirs_exist_ok=True)
    for spec in STORED_TABLES:
        awkward.write_table(tmp_path, spec, [])
    source_tables, actions = one_by_one.load(tmp_path)[0], {}
    for spec in STORED_TABLES:
        target = {
            itemgetter(*spec.key)(row): row for row in read_rows(awkward_dir, spec.name)
        }
        actions |= dict.fromkeys(target, "unchanged")
        for row in source_tables[spec.name]:
            key = itemgetter(*spec.key)(row)
            dates = target.get(key, {}).get("gamedate"), row.get("gamedate")
            if key not in target or all(dates) and dates[0] < dates[1]:
                actions[key], target[key] = (
                    "updated" if key in target else "inserted"
                ), row
        awkward.write_table(tmp_path, spec, list(target.values()))

    totals = query_duckdb(tmp_path, MERGE_TOTALS_SQL)
    expected = [row | {"action": actions.get(row["gamepk"])} for row in totals]
    assert_same_rows(
        collect_dicts(loads.merge_into_database(spark, awkward_dir)), expected
    )


def test_create_tables_reports_schema_and_column_stats(spark, awkward_dir):
    expected = []
    for spec in STORED_TABLES:
        rows = read_rows(awkward_dir, spec.name)
        for position, (name, dtype) in enumerate(spec.columns.items(), start=1):
            expected.append(
                {
                    "table_name": spec.name,
                    "column_name": name,
                    "position": position,
                    "data_type": dtype,
                    "is_key": name in spec.key,
                    "is_required": name in spec.required,
                    "num_rows": len(rows),
                    "num_nulls": sum(row[name] is None for row in rows),
                }
            )
    assert len(expected) == 41
    assert_same_rows(collect_dicts(loads.create_tables(spark, awkward_dir)), expected)
