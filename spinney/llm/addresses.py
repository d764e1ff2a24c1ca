"""Column expressions for parsing URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_like,
    substring_index,
    translate,
    when,
)

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Common second-level domains under country-code TLDs, as in example.co.uk.
SECOND_LEVEL_DOMAINS = ("ac", "co", "com", "edu", "gov", "net", "org")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Extract the lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment; empty if absent."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 2)


def extract_tld(host: Column | str) -> Column:
    """Extract the top-level domain, excluding any port; empty for a single-label hostname."""
    return regexp_extract(host, r"\.([^.:]+)(:[0-9]*)?\z", 1)


def extract_domain(host: Column | str) -> Column:
    """Extract the registered domain: the last two labels of the host, or three as in example.co.uk."""
    has_cc_sld = regexp_like(
        host, lit(rf"\.({'|'.join(SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}(:[0-9]*)?\z")
    )
    return when(has_cc_sld, substring_index(host, ".", -3)).otherwise(
        substring_index(host, ".", -2)
    )
