"""Editor activity and article features on a few made-up rows."""

import datetime as dt

from editwars.operators.history import editor_activity
from editwars.operators.scoring import conflict_features


def test_editors_without_name_share_one_row(spark):
    day = [dt.datetime(2010, 1, d) for d in range(1, 6)]
    edits = spark.createDataFrame(
        [("Ann", 1, 1, day[0]), ("Ann", 1, 0, day[3]), ("Ann", 2, 2, day[1]), ("ann", 2, 0, day[2]), (None, 1, 0, day[4]), (None, 3, 1, day[0])],
        "username string, entity_id long, reverts_ind long, time_stamp timestamp")
    contested = spark.createDataFrame([(1,)], "entity_id long")
    assert {tuple(r) for r in editor_activity(edits, contested).collect()} == {
        ("Ann", 3, 2, 3, 2, day[0], day[3]), ("ann", 1, 1, 0, 0, day[2], day[2]), (None, 2, 2, 1, 1, day[0], day[4])}


def test_features_count_distinct_values(spark):
    scores = spark.createDataFrame([(1, 5, 2, 0, 90, 0.4, 1.0), (2, 1, 0, 0, 10, 0.0, 0.0)],
                                   "entity_id long, nofedits long, reverts long, bots long, len_text int, ratio double, conflict_score double")
    articles = spark.createDataFrame([(1, ["a", "a", "B"], ["x"]), (2, [], None)],
                                     "entity_id long, categories array<string>, infoboxes array<string>")
    citations = spark.createDataFrame(
        [(1, "http://h/1", "h", "cite web"), (1, "http://h/2", "h", "cite news"), (1, "", "", "cite web"), (1, None, None, "cite book")],
        "entity_id long, url string, host string, template string")
    rows = {tuple(r) for r in conflict_features(scores, articles, citations).collect()}
    assert rows == {(1, 5, 2, 0, 90, 2, 1, 4, 2, 1, 3, 0.4, 1.0), (2, 1, 0, 0, 10, 0, 0, 0, 0, 0, 0, 0.0, 0.0)}
