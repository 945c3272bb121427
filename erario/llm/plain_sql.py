"""Plain DuckDB SQL equivalents of selected queries. They assume that ids are unique within each table."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

EXACT_DUPLICATES = (_SQL_DIR / "exact_duplicates.sql").read_text(encoding="utf-8")
NEAR_DUPLICATES = (_SQL_DIR / "near_duplicates.sql").read_text(encoding="utf-8")
COLLOCATIONS = (_SQL_DIR / "collocations.sql").read_text(encoding="utf-8")
BEST_MATCHES = (_SQL_DIR / "best_matches.sql").read_text(encoding="utf-8")

# Covers the leading columns of the license scan, which depend only on exact phrase matches.
BASE_LICENSE_PHRASES = (_SQL_DIR / "base_license_phrases.sql").read_text(
    encoding="utf-8"
)
