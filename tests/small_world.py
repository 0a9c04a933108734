"""A synthetic gazetteer, lexicon and posts, small enough to compute expected results by hand."""

import json

from moodatlas.sources.tables import SCHEMAS
from tests.samples import create_jvm_df

NORTH = [0.0, 10.0]
DISTRICT = [0.0, 0.0]
ABROAD = [50.0, 0.0]

_TABLES = {
    "places": [
        (1, 10.0, 0.0, "Upton", "Nórth", None, "US"),
        (2, 0.0, 0.0, "Capital", "Centre, F.D.", None, "US"),
        (3, 0.0, 50.0, "Faraway", "Nórth", None, "ZZ"),
    ],
    "lexicon": [("good", 0.5, 1.0, False), ("bad", -1.0, 1.0, False)],
    "state_codes": [
        ("NO", "Nórth"),
        ("SO", "South"),
        ("WS", "West South"),
        ("EA", "East"),
    ],
}


def write_table(spark, path, name: str, rows: list | None = None) -> str:
    """Append one Parquet file of a standard table to ``path``, using this module's sample rows by default."""
    df = create_jvm_df(spark, _TABLES[name] if rows is None else rows, SCHEMAS[name])
    df.coalesce(1).write.mode("append").parquet(str(path))
    return str(path)


def scorer_paths(spark, base_dir) -> dict[str, str]:
    """Write the lookup tables that scoring jobs need and return their paths."""
    return {
        name: write_table(spark, base_dir / name, name)
        for name in ("places", "lexicon")
    }


def make_post_line(post_id: int, text: str, point: list[float]) -> str:
    return json.dumps(
        {
            "id": post_id,
            "text": text,
            "coordinates": {"type": "Point", "coordinates": point},
        }
    )
