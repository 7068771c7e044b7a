"""URL helpers. Components are extracted without validation, so malformed URLs never raise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtrace.functions.text import empty_to_null


def extract_origin(url: Column | str) -> Column:
    """Extract ``scheme://host[:port]`` from an HTTP(S) URL, dropping user info as it may contain credentials."""
    return F.regexp_replace(url, r"(?s)\A(https?://)(?:[^/?#]*@)?([^/?#]*).*", "$1$2")


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host without a leading ``www.``. Returns null if the input is not an HTTP(S) URL."""
    return empty_to_null(
        F.regexp_extract(F.lower(url), r"\Ahttps?://(?:www\.)?([^/:?#]*)", 1)
    )


def connection_url(
    base_url: Column | str, workspace_id: Column | str, connection_id: Column | str
) -> Column:
    """Build the URL of a connection in the loader's web UI."""
    return F.concat(
        base_url,
        F.lit("/workspaces/"),
        workspace_id,
        F.lit("/connections/"),
        connection_id,
    )
