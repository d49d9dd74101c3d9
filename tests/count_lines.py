"""Tables of raw count lines for the tests."""


def lines_df(spark, lines):
    """A line table with ids 0.. for count lines given as Python strings."""
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id bigint, line string")
