"""Rendering then parsing a line gives back every field's text (CR and LF read as spaces)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civix import spec
from civix.operators import delivery

field = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab |"\r\n,é日\t ')), max_size=12))
row = st.tuples(*[field] * 12)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=30))
def test_render_parse_round_trip(spark, rows):
    schema = ", ".join(f"{c} string" for c in spec.EXTRACT_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    lines = delivery.render_lines(df)
    parsed = lines.select(F.transform(delivery.split_fields(F.col("csv_line")), delivery.unquote).alias("f")).collect()
    expected = [tuple(("" if v is None else v.replace("\r", " ").replace("\n", " ")) for v in r) for r in rows]
    assert sorted(tuple(p.f) for p in parsed) == sorted(expected)
