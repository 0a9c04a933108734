"""Lookup table of state postal codes."""

from pyspark.sql import DataFrame, SparkSession

from moodatlas.sources.tables import SCHEMAS, read_table

# The fifty US states with their postal codes, sorted by name.
US_STATES = """
    AL Alabama, AK Alaska, AZ Arizona, AR Arkansas, CA California, CO Colorado, CT Connecticut,
    DE Delaware, FL Florida, GA Georgia, HI Hawaii, ID Idaho, IL Illinois, IN Indiana, IA Iowa,
    KS Kansas, KY Kentucky, LA Louisiana, ME Maine, MD Maryland, MA Massachusetts, MI Michigan,
    MN Minnesota, MS Mississippi, MO Missouri, MT Montana, NE Nebraska, NV Nevada,
    NH New Hampshire, NJ New Jersey, NM New Mexico, NY New York, NC North Carolina,
    ND North Dakota, OH Ohio, OK Oklahoma, OR Oregon, PA Pennsylvania, RI Rhode Island,
    SC South Carolina, SD South Dakota, TN Tennessee, TX Texas, UT Utah, VT Vermont, VA Virginia,
    WA Washington, WV West Virginia, WI Wisconsin, WY Wyoming
"""


def read_state_codes(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read ``code`` and ``state`` from Parquet, defaulting to the fifty US states if no path is given."""
    if path:
        return read_table(spark, path, "state_codes")
    entries = [
        entry.split(maxsplit=1) for entry in map(str.strip, US_STATES.split(","))
    ]
    return spark.createDataFrame(entries, SCHEMAS["state_codes"])
