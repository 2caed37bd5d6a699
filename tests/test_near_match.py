"""Tests for edit-distance matching against a brute-force reference, including sequentially numbered titles."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, levenshtein, lit, struct

from starloom.frames import create_dataframe
from starloom.operators import near_match
from starloom.operators.near_match import nearest_within_distance
from tests.support import get_physical_plan


def collect_nearest_matches(probes_df, entries_df, max_distance=2):
    matches_df = nearest_within_distance(
        probes_df, entries_df, "artist", "sought", "title", "song_id", max_distance
    )
    return sorted(map(tuple, matches_df.collect()))


def add_typos(rng, text):
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", "1", "7", "é", "🎵"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    ("fixture", "max_distance"),
    [("spark", 0), ("spark", 1), ("spark", 2), ("as_if_large", 2)],
)
def test_nearest_match_equals_brute_force(request, fixture, max_distance):
    spark = request.getfixturevalue(fixture)
    rng = Random(1)
    titles = [("a", f"track {number:04}") for number in rng.sample(range(3000), 300)]
    titles += [
        ("a", ""),
        ("a", "x"),
        ("a", None),
        ("a", "trick 0017"),
        ("b", "track 0001"),
        (None, "track 0002"),
    ]
    probe_rows = {
        (artist, title and add_typos(rng, title)) for artist, title in titles
    } | {("c", "track 0001")}
    rng.shuffle(titles)
    entry_rows = [(*title, song_id) for song_id, title in enumerate(titles)]
    entries_df = create_dataframe(
        spark, entry_rows, "artist string, title string, song_id int"
    )
    probes_df = create_dataframe(
        spark, list(probe_rows), "artist string, sought string"
    )

    pairs_df = probes_df.join(entries_df, "artist").withColumn(
        "distance", levenshtein("sought", "title")
    )
    grouped_matches = pairs_df.filter(col("distance") <= max_distance).groupBy(
        "artist", "sought"
    )
    best_matches = grouped_matches.agg(F.min(struct("distance", "song_id"))).collect()
    assert collect_nearest_matches(probes_df, entries_df, max_distance) == sorted(
        (artist, text, *entry) for artist, text, entry in best_matches
    )


def test_sequential_titles_avoid_all_pairs_comparison(spark, monkeypatch):
    compute_distances = near_match._measured
    pair_counts = []

    def spy_compute_distances(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return compute_distances(pairs_df, *args)

    monkeypatch.setattr(near_match, "_measured", spy_compute_distances)
    base_df = spark.range(5000).withColumn("artist", lit("a"))
    entries_df = base_df.select(
        "artist",
        format_string("track %04d", "id").alias("title"),
        col("id").alias("song_id"),
    )
    probes_df = base_df.select(
        "artist", format_string("trak %04d", "id").alias("sought")
    )
    assert collect_nearest_matches(probes_df, entries_df) == [
        ("a", f"trak {number:04}", 1, number) for number in range(5000)
    ]
    assert sum(pair_counts) < 100 * 5000


def test_substrings_of_small_probe_table_are_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    entries_df = session.range(20_000).selectExpr(
        "string(id) AS artist", "md5(string(id)) AS title"
    )
    probes_df = session.range(1000).selectExpr(
        "string(id) AS artist", "md5(string(id)) || 's' AS sought"
    )
    pairs_df = near_match.join_within_distance(
        probes_df, entries_df, "artist", "sought", "title", 2
    )
    assert {(row.artist, row.distance) for row in pairs_df.collect()} == {
        (str(number), 1) for number in range(1000)
    }
    assert "BroadcastExchange" not in get_physical_plan(pairs_df)
