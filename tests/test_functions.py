"""Column helpers: comet rule, normal designations, text, sky frames."""

import pytest
from pyspark.sql import functions as F

from cometlens.functions.designations import is_comet, normal_designation
from cometlens.functions.sky import to_frame


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize("desg,comet", [
    ("117P", True), (" 117P", True), ("C/2019 Q7", True), ("Calypsa", True), ("4015", True),
    ("141P-B", False), ("117P/NAME", False), ("117P ", False), ("2I", False), ("c/2020 F9", False),
    ("117P\n", False), ("2020 KT14", False), (None, False),
])
def test_comet_rule(spark, desg, comet):
    assert one(spark, is_comet, desg) is comet


def test_normal_designation(spark):
    assert one(spark, normal_designation, "  c/2019  q7\t(name) ") == "C/2019 Q7 (NAME)"
    assert one(spark, normal_designation, "ümlaut") == "ÜMLAUT"


def test_frames(spark):
    df = spark.createDataFrame([(90.0, 23.4392911), (266.40499, -28.93617), (0.0, 90.0)], "ra double, dec double")
    ecl = [to_frame(F.col("ra"), F.col("dec"), "ecliptic")]
    lon, lat = ecl[0]
    r = df.select(lon.alias("lon"), lat.alias("lat")).first()
    assert abs(r.lon - 90) < 1e-9 and abs(r.lat) < 1e-9
    glon, glat = to_frame(F.col("ra"), F.col("dec"), "galactic")
    rows = df.select(glon.alias("l"), glat.alias("b")).collect()
    centre, pole = rows[1], rows[2]
    assert min(abs(centre.l), abs(centre.l - 360)) < 1e-3 and abs(centre.b) < 1e-3
    assert abs(pole.l - 122.93192) < 1e-6 and abs(pole.b - 27.12825) < 1e-6
