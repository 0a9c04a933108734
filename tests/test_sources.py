"""Tests for readers and writers. All posts and corrupt lines are synthetic."""

import math

import pytest
from pyspark.errors import AnalysisException

from moodatlas.plans import intake
from moodatlas.sources.factors import read_factors
from moodatlas.sources.folders import read_tables, write_tables
from moodatlas.sources.lexicon import read_lexicon
from moodatlas.sources.places import read_places
from moodatlas.sources.posts import decode_posts, filter_geotagged, split_valid_posts
from moodatlas.sources.scores import (
    decode_scores,
    read_score_csv,
    read_scores,
    rejected_scores,
    write_score_csv,
)
from moodatlas.sources.state_codes import read_state_codes
from moodatlas.sources.state_store import read_states, write_by_state
from moodatlas.sources.tables import SCHEMAS, load, read_table
from moodatlas.sources.versions import KeyedTable
from tests.samples import create_jvm_df
from tests.support import assert_rows_equal, get_physical_plan, settings

COORDINATES_JSON = '"coordinates": {"type": "Point", "coordinates": [-74.5, 40]}'
SCORES_SCHEMA = "state string, score double"

USABLE_LINES = {
    f'{{"id": 1, "text": "hi", {COORDINATES_JSON}}}': (1, "hi", 40, -74.5),
    f' {{{COORDINATES_JSON}, "text": " ", "id": -9223372036854775808}}\t': (
        -(2**63),
        " ",
        40,
        -74.5,
    ),
    rf'{{"id": "7", "text": "é😀\n\"", {COORDINATES_JSON}}}': (
        None,
        'é😀\n"',
        40,
        -74.5,
    ),
    f'{{"id": 9223372036854775808, "text": "5", {COORDINATES_JSON}}}': (
        None,
        "5",
        40,
        -74.5,
    ),
    f'{{"id": 1.0, "text": "a", "quoted_status": {{"id": 3, "text": "b"}}, {COORDINATES_JSON}}}': (
        None,
        "a",
        40,
        -74.5,
    ),
    f'{{"_marker": [], "text": "a", {COORDINATES_JSON}}}': (None, "a", 40, -74.5),
    '{"id": 2, "text": "a", "coordinates": {"type": 1, "type": 2, "coordinates": [1, 2.5]}}': (
        2,
        "a",
        2.5,
        1,
    ),
    f'{{"id": {{"a": 1, "a": 2}}, "text": "a", {COORDINATES_JSON}}}': (
        None,
        "a",
        40,
        -74.5,
    ),
    '{"text": "a", "coordinates": {"coordinates": [1.8e2, -90, "high"]}}': (
        None,
        "a",
        -90,
        180,
    ),
    '{"text": "a", "coordinates": {"coordinates": [0.12345678901234567, 1e-7]}}': (
        None,
        "a",
        1e-7,
        0.12345678901234567,
    ),
}
REJECTED_LINES = {
    "blank": ["", " \t "],
    "malformed": [
        "plain text",
        "null",
        "17",
        '"text"',
        "[]",
        " ",
        f'[{{"text": "hi", {COORDINATES_JSON}}}]',
        f'{{"text": "hi", {COORDINATES_JSON}',
        f'{{"text": "hi", {COORDINATES_JSON}, "user": "cut',
        f'{{"text": "hi", {COORDINATES_JSON}}} trailing',
        f'{{"text": "hi", {COORDINATES_JSON}}}]}}',
        f'{{"text": "hi", {COORDINATES_JSON}}},{{"text": "again"}}',
        f'{{"text": "hi", {COORDINATES_JSON}}}{{"text": "again"}}',
        f'{{"text": "hi", {COORDINATES_JSON},}}',
        *(
            f'{{"text": "hi", {COORDINATES_JSON}}},{{"_marker":{length}}}]}}'
            for length in range(70, 110)
        ),
        rf'{{"text": "bad \u00e escape", {COORDINATES_JSON}}}',
        f"{{'text': 'hi', {COORDINATES_JSON}}}",
        '{"text": "hi", "coordinates": {"coordinates": [NaN, 1]}}',
    ],
    "no_text": [
        "{}",
        '{"delete": {"status": {"id": 4}}}',
        *(
            f'{{"text": {text}, {COORDINATES_JSON}}}'
            for text in ('""', "null", "5", "true", '["a"]', '{"a": "b"}')
        ),
        f'{{"Text": "hi", {COORDINATES_JSON}}}',
        f'{{"text": {{"a": 1, "a": 2}}, {COORDINATES_JSON}}}',
    ],
    "no_location": [
        '{"text": "hi"}',
        '{"text": "hi", "coordinates": null, "geo": {"coordinates": [1, 2]}}',
    ],
    "bad_location": [
        '{"text": "hi", "coordinates": {"a": 1, "a": 2, "coordinates": "[1, 2]"}}',
        *(
            f'{{"text": "hi", "coordinates": {value}}}'
            for value in ("{}", "[1, 2]", '"here"', "0")
        ),
        *(
            f'{{"text": "hi", "coordinates": {{{duplicate_keys}"coordinates": {point}}}}}'
            for duplicate_keys in ("", '"a": 1, "a": 2, ')
            for point in (
                "null",
                "[]",
                "[1]",
                "[1, null]",
                '["1", 2]',
                "[true, 2]",
                "[[1], 2]",
                "[40, -120]",
            )
        ),
    ],
}


def test_post_lines_are_decoded_or_rejected_with_a_reason(spark):
    rejected = [
        (line, status) for status, lines in REJECTED_LINES.items() for line in lines
    ]
    expected = [(line, "ok", *post) for line, post in USABLE_LINES.items()]
    expected += [(*row, None, None, None, None) for row in rejected]
    lines_df = create_jvm_df(spark, [row[:1] for row in expected], "line string")
    assert_rows_equal(decode_posts(lines_df), expected, rel=0, tolerance=0)
    assert_rows_equal(split_valid_posts(lines_df)[1], rejected)


def test_duplicate_json_keys_use_last_value(spark):
    # JSON leaves duplicate keys unspecified and DuckDB uses the first, so the SQL checks exclude these lines.
    lines = [
        '{"text": "a", "coordinates": {"coordinates": [9, 9], "coordinates": [ 1 , 2, {}]}}',
        '{"text": "b", "text": "a", "coordinates": {"coordinates": [1, 2]}}',
    ]
    decoded_df = decode_posts(
        create_jvm_df(spark, [(line,) for line in lines], "line string")
    )
    assert_rows_equal(decoded_df.select("text", "lon", "lat"), [("a", 1, 2)] * 2)


def test_quarantined_lines_are_stored_unchanged(spark, data_dir, tmp_path):
    for plan, table, partition_dir in [
        (intake.parse_post_lines, "post_lines", "kind=quarantined"),
        (intake.parse_score_lines, "score_lines", ""),
    ]:
        rejected_df = plan(spark, data_dir, str(tmp_path / table)).where(
            "status != 'ok'"
        )
        expected_df = rejected_df.join(load(spark, data_dir, table), "line_id").select(
            "line_id", "line", "status"
        )
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / table / partition_dir)).select(
                expected_df.columns
            ),
            expected_df,
        )


def test_filter_geotagged_requires_text_and_valid_coordinates(spark):
    points = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, 91.0],
        [1.0, 2.0, 3.0],
    ]
    posts = [(" ", {"coordinates": point}) for point in points]
    posts += [
        ("", {"coordinates": [1.0, 2.0]}),
        (None, {"coordinates": [1.0, 2.0]}),
        ("a", None),
    ]
    posts_df = create_jvm_df(
        spark, posts, "text string, coordinates struct<coordinates: array<double>>"
    )
    assert_rows_equal(filter_geotagged(posts_df), [(" ", 2.0, 1.0)])


def test_score_lines_split_on_last_comma(spark):
    invalid_scores = [
        "",
        "NA",
        "nan",
        "Infinity",
        "1e999",
        "0x1p3",
        "1d",
        "1_0",
        "1 2",
        ".",
        "-",
        "1e",
        "٣",
        "\t1",
    ]
    expected = [
        ("Corvane, F.D.,0.5", "ok", "CORVANE, F.D.", 0.5),
        ("  são été ,  -.25e+1 ", "ok", "SÃO ÉTÉ", -2.5),
        ('"quoted",+3.', "ok", '"QUOTED"', 3.0),
        ("", "no_comma", None, None),
        ("0.5", "no_comma", None, None),
        ("  ,0.5", "no_state", None, 0.5),
        ("state,score", "no_score", "STATE", None),
        *((f"a,{text}", "no_score", "A", None) for text in invalid_scores),
    ]
    lines_df = create_jvm_df(spark, [row[:1] for row in expected], "line string")
    assert_rows_equal(decode_scores(lines_df), expected)
    assert_rows_equal(
        rejected_scores(lines_df), [row[:2] for row in expected if row[1] != "ok"]
    )


def test_score_csv_round_trip(spark, tmp_path):
    names = [
        "A, B",
        ' "padded" ',
        "É",
        "back\\",
        '\\"',
        "#hash",
        "two\nlines",
        "a\r\nb",
        "null",
        " ",
        '""',
    ]
    rows = [(name, 0.1 + 0.2) for name in names] + [
        ("A", 1e-17),
        ("A", 1e-17),
        ("A", 5e-324),
        (None, None),
    ]
    path = str(tmp_path / "scores")
    write_score_csv(
        create_jvm_df(spark, [*rows, ("", math.nan), ("B", math.inf)], SCORES_SCHEMA),
        path,
    )
    assert_rows_equal(
        read_score_csv(spark, path),
        [*rows, ("", None), ("B", None)],
        rel=0,
        tolerance=0,
    )


def test_plain_and_quoted_score_csv_return_same_rows(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("Corvane, F.D.,0.5\n b ,\n")
    write_score_csv(
        create_jvm_df(spark, [("Corvane, F.D.", 0.5), (" b ", None)], SCORES_SCHEMA),
        str(tmp_path / "quoted"),
    )
    for name in ("plain.csv", "quoted"):
        assert_rows_equal(
            read_scores(spark, str(tmp_path / name)),
            [("CORVANE, F.D.", 0.5), ("B", None)],
        )


def test_read_scores_rejects_incomplete_write(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "part-00000").write_text("A,1\n")
    with pytest.raises(FileNotFoundError, match="half written"):
        read_scores(spark, str(tmp_path))


def test_replacing_existing_output_requires_overwrite(spark, tmp_path):
    path = str(tmp_path / "scores")
    old_df, new_df = (
        create_jvm_df(spark, [(name, 1.0)], SCORES_SCHEMA) for name in ("old", "new")
    )
    write_score_csv(old_df, path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_score_csv(new_df, path)
    assert_rows_equal(read_score_csv(spark, path), [("old", 1.0)])
    write_score_csv(new_df, path, overwrite=True)
    assert_rows_equal(read_score_csv(spark, path), [("new", 1.0)])


def test_unrelated_files_are_never_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_score_csv(
                create_jvm_df(spark, [("A", 1.0)], SCORES_SCHEMA),
                str(path),
                overwrite=True,
            )
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_tables_rejects_incomplete_write(spark, tmp_path):
    write_tables({"numbers": spark.range(2)}, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        write_tables(
            {"numbers": spark.range(1).selectExpr("int(raise_error('stopped'))")},
            str(tmp_path),
        )
    with pytest.raises(FileNotFoundError):
        read_tables(spark, str(tmp_path))
    assert_rows_equal(
        write_tables({"numbers": spark.range(1)}, str(tmp_path))["numbers"], [(0,)]
    )


def test_read_factors_normalizes_column_names_and_types(spark, tmp_path):
    header = "code,cost.of.life,sun%,clear.days,Rain (mm)\n"
    (tmp_path / "a.csv").write_text(header + "01,100,58,,1.5\n")
    (tmp_path / "b.csv").write_text(header + ",93,,,2\n")
    factors_df = read_factors(spark, str(tmp_path))
    assert factors_df.schema.simpleString() == (
        "struct<code:string,cost_of_life:double,sun_pct:int,clear_days:int,rain_mm:double>"
    )
    assert_rows_equal(
        factors_df, [("01", 100, 58, None, 1.5), (None, 93, None, None, 2)]
    )


def test_read_factors_infers_widest_type_across_files(spark, tmp_path):
    header = "small,large,real,word,empty,sun%,clear.days\n"
    (tmp_path / "a.csv").write_text(header + "1,1,1,1,,1,1\n")
    (tmp_path / "b.csv").write_text(
        header + '-2147483648,2147483648,1e3,"say ""x""",,2.5,NA\n'
    )
    factors_df = read_factors(spark, str(tmp_path))
    assert [dtype for _, dtype in factors_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
        "double",
        "int",
    ]
    assert_rows_equal(
        factors_df,
        [
            (1, 1, 1, "1", None, 1, 1),
            (-(2**31), 2**31, 1000, 'say "x"', None, 2.5, None),
        ],
    )


@pytest.mark.parametrize("note", ["a\nb", "a\n", "\nb", "a,1\n2,b", "\n"])
@pytest.mark.parametrize("header", ["note,rain", "rain,note", "note"])
def test_read_factors_detects_multiline_values_in_any_position(
    spark, tmp_path, header, note
):
    (tmp_path / "a.csv").write_text(
        f"{header}\n" + header.replace("rain", "7").replace("note", f'"{note}"') + "\n"
    )
    expected = tuple({"note": note, "rain": 7}[name] for name in header.split(","))
    assert_rows_equal(read_factors(spark, str(tmp_path)), [expected])


def test_read_states_matches_full_names_and_prunes_partitions(spark, tmp_path):
    names = ["Velmora", "West Velmora", "velmora ", "É/..", "È/..", "", None, "VELMORA"]
    scores_df = create_jvm_df(
        spark,
        [(i, name, i or math.nan) for i, name in enumerate(names)],
        SCHEMAS["scores"],
    )
    for _ in range(2):
        write_by_state(scores_df, str(tmp_path))
    result_df = read_states(spark, str(tmp_path), ["velmora", "é/.."])
    assert_rows_equal(
        result_df, [(0, "VELMORA", None), (3, "É/..", 3.0), (7, "VELMORA", 7.0)]
    )
    assert "PartitionFilters: [shelf" in get_physical_plan(result_df)
    assert spark.read.parquet(str(tmp_path)).count() == len(names)


def test_read_places_loads_gazetteer_csv(spark, tmp_path):
    rows = ['1.5,2,Capital,"Centre, F.D.",,US'] * 2 + ["1.5,2,Twin,,,NA"]
    (tmp_path / "places.csv").write_text(
        "\n".join(["lat,lon,name,admin1,admin2,cc", *rows])
    )
    places_df = read_places(spark, str(tmp_path / "places.csv"))
    assert places_df.select("place_id").distinct().count() == 2
    assert_rows_equal(
        places_df.drop("place_id"),
        [
            (1.5, 2, "Capital", "Centre, F.D.", None, "US"),
            (1.5, 2, "Twin", None, None, "NA"),
        ],
    )


def test_read_lexicon_aggregates_word_senses(spark, tmp_path):
    (tmp_path / "senses.xml").write_text("""<sentiment>
        <word form="pretty" pos="JJ" sense="pleasing" polarity="1.0" intensity="1.0" />
        <word form="pretty" pos="JJ" polarity="0.5" intensity="1.0" />
        <word form="pretty" pos="RB" polarity="0.25" intensity="2.0" />
        <word form="Dull" polarity="-0.5" />
    </sentiment>""")
    lexicon_df = read_lexicon(spark, str(tmp_path / "senses.xml"))
    assert_rows_equal(
        lexicon_df, [("pretty", 0.5, 1.5, True), ("dull", -0.5, 1.0, False)]
    )


def test_built_in_state_codes_cover_fifty_states(spark):
    codes = dict(read_state_codes(spark).collect())
    assert len(codes) == len(set(codes.values())) == 50
    assert (codes["NY"], codes["WY"]) == ("New York", "Wyoming")


def test_keyed_table_keeps_latest_rows_after_replay_and_compaction(spark, tmp_path):
    schema = "id long, age long, label string"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["id"], recency="age", compact_every=2
    )
    assert_rows_equal(table.read(), [])
    batches = [
        [(1, 5, "first"), (2, 5, "first")],
        [(1, 6, None)],
        [(2, 4, "stale"), (3, 1, "new")],
    ]
    for batch_id in (0, 1, 1, 2, 2):
        table.upsert(create_jvm_df(spark, batches[batch_id], schema), batch_id)
    assert_rows_equal(table.read(), [(1, 6, None), (2, 5, "first"), (3, 1, "new")])
    assert not any("changes/0" in path for path in table.read().inputFiles())


def test_small_upsert_does_not_rewrite_or_shuffle_large_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id long, age int", ["id"], recency="age", compact_every=1
    )
    for batch_id, batch_size in enumerate([100, 3]):
        table.upsert(
            spark.range(batch_size).selectExpr("id", f"{batch_id} AS age"), batch_id
        )
    assert [path.name for path in (tmp_path / "snapshots").iterdir()] == ["0"]
    assert_rows_equal(table.read(), [(n, int(n < 3)) for n in range(100)])
    assert "SortMergeJoin" not in get_physical_plan(table.read())


def test_score_csv_is_splittable_via_directory_glob_or_file_path(spark, tmp_path):
    scores_df = spark.range(0, 3000, 1, 1).selectExpr(
        "'Centre, F.D.' AS state", "id / 3000 AS score"
    )
    write_score_csv(scores_df, f"{tmp_path}/out")
    expected = [("CENTRE, F.D.", n / 3000) for n in range(3000)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        for path in (
            f"{tmp_path}/out",
            f"{tmp_path}/out/part-*",
            str(next(tmp_path.glob("out/part-*"))),
        ):
            assert read_scores(spark, path).rdd.getNumPartitions() > 5
            assert_rows_equal(read_scores(spark, path), expected)
    (tmp_path / "bare.csv").write_text('"a, b",0.5\n')
    assert_rows_equal(
        read_scores(spark, f"{tmp_path}/bare.csv", quoted=True), [("A, B", 0.5)]
    )


def test_factor_csv_is_splittable_unless_multiline(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("code,x\n" + '"a,b",1.5\n' * 3000)
    (tmp_path / "broken.csv").write_text('code,x\n"a\nb",1.5\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        single_line_df = read_factors(spark, f"{tmp_path}/plain.csv")
        assert single_line_df.rdd.getNumPartitions() > 5
        assert_rows_equal(single_line_df, [("a,b", 1.5)] * 3000)
    assert_rows_equal(read_factors(spark, f"{tmp_path}/broken.csv"), [("a\nb", 1.5)])


def test_read_table_rejects_missing_columns(spark, tmp_path):
    spark.range(1).toDF("score_id").write.parquet(f"{tmp_path}/scores")
    with pytest.raises(ValueError, match="lacks the columns state, score"):
        read_table(spark, f"{tmp_path}/scores", "scores")
