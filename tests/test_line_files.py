import datetime as dt
import glob
import io
import os

import pandas as pd
import pytest

from fieldhouse.functions.inference import infer_types
from fieldhouse.operators.staging import stage_to_schema
from fieldhouse.sources.tables import VENUES_DDL
from tests.conftest import duck

LINE_TYPES = {
    "schedule_date": "DATE", "schedule_season": "BIGINT", "schedule_week": "STRING", "schedule_playoff": "BOOLEAN",
    "team_home": "STRING", "score_home": "BIGINT", "score_away": "BIGINT", "team_away": "STRING",
    "team_favorite_id": "STRING", "spread_favorite": "DOUBLE", "over_under_line": "STRING", "stadium": "STRING",
    "stadium_neutral": "BOOLEAN", "weather_temperature": "BIGINT", "weather_wind_mph": "BIGINT",
    "weather_humidity": "BIGINT", "weather_detail": "STRING", "source_note": "STRING",
}


def latest_files(tables_dir, pattern):
    con = duck(tables_dir)
    return con.execute(
        f"SELECT file_name, landed_at, content FROM csv_drops WHERE regexp_matches(file_name, '{pattern}') "
        "QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_name)").fetchall()


def pandas_rows(files):
    """Records of every file with pandas' own CSV parser, as (file_name, {column: value})."""
    out = []
    for name, _, content in files:
        frame = pd.read_csv(io.StringIO(content), dtype=str, keep_default_na=False, na_values=[""])
        for rec in frame.to_dict("records"):
            out.append((name, {k: (None if isinstance(v, float) else v) for k, v in rec.items()}))
    return out


def test_type_rules_on_made_up_values(spark):
    cases = {
        "years": (["1971", "1972", None], "BIGINT"),
        "bits": (["0", "1", None], "BIGINT"),
        "spreads": (["-3", "-6.5", None], "DOUBLE"),
        "flags": (["TRUE", "false", None], "BOOLEAN"),
        "us_dates": (["9/2/1971", "12/30/1971", None], "DATE"),
        "iso_dates": (["1971-09-02", "1971-12-30", None], "DATE"),
        "stamps": (["1971-09-02 13:00:00", "1971-09-03 20:30:00", None], "TIMESTAMP"),
        "weeks": (["1", "Final", None], "STRING"),
        "blank": (["41.5", " ", None], "STRING"),
        "spaced": ([" 41", "42", None], "STRING"),
        "thousands": (["61,500", "61500", None], "STRING"),
        "zips": (["02035", "60605", None], "STRING"),
        "suffix": (["1d", "2", None], "STRING"),
        "empty": ([None, None, None], "STRING"),
    }
    names = list(cases)
    data = [tuple(cases[n][0][i] for n in names) for i in range(3)]
    df = spark.createDataFrame(data, ", ".join(f"{n} string" for n in names))
    assert infer_types(df, names) == {n: cases[n][1] for n in names}


def test_staging_fails_naming_the_column(spark):
    df = spark.createDataFrame([("Made-up Park", "19x5")], "stadium_name string, stadium_open string")
    with pytest.raises(Exception, match="stadium_open"):
        stage_to_schema(df, VENUES_DDL).collect()
    out = stage_to_schema(spark.createDataFrame([("Made-up Park", "1995", "x")], "stadium_name string, "
                          "stadium_open string, extra string"), VENUES_DDL)
    assert out.columns[:3] == ["stadium_name", "stadium_location", "stadium_open"] and len(out.columns) == 16
    assert out.first().stadium_open == 1995
