import contextlib
import io
import re

import pytest

from touchline.options import minimal_options, standard_options
from touchline.plans.curate import LandingTables, curate
from touchline.tables import FRAME_RECORD_SCHEMA

# The JVM only interprets methods with more bytes than this.
COMPILED = 8000


@pytest.mark.parametrize("options", [standard_options(), minimal_options()])
def test_curation_code_is_short_enough_to_compile(spark, options):
    frames = spark.createDataFrame([], FRAME_RECORD_SCHEMA)
    squad = "array<struct<name:string,position:string,optaId:string>>"
    metadata = spark.createDataFrame([], f"source_path string, description string, year int, month int, day int, "
                                         f"pitchLength double, pitchWidth double, homePlayers {squad}, awayPlayers {squad}")
    sources = spark.createDataFrame([(1, "g1.parquet")], "opta_match_id long, chosen_path string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    text = io.StringIO()
    try:
        with contextlib.redirect_stdout(text):
            curate(LandingTables(frames, None, metadata), options, sources=sources).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", text.getvalue())]
    assert sizes and max(sizes) < COMPILED
