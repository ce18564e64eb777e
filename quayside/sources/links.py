"""Archive download links found in saved download pages.

Pages are rows (``page_id``, ``url``, ``html``).  Anchors are found with
regular expressions evaluated by Spark; HTML comments and script blocks are
removed first so links mentioned there are not taken.  Only resolving a
relative link against its page address uses Python (the standard library's
RFC 3986 resolution), and only for links that matched.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default link pattern: an href whose path ends in .zip (any case), query
# string and fragment allowed.
ZIP_LINK_PATTERN = r"(?i)^[^?#]*\.zip([?#].*)?$"

_COMMENTS = r"(?s)<!--.*?-->"
_SCRIPTS = r"(?is)<script\b.*?</script\s*>"
_ANCHOR_HREF = r"(?is)<a\s[^>]*?(?<=\s)href\s*=\s*(\"[^\"]*\"|'[^']*')"
_YEAR_IN_NAME = r"(?i)(\d{4})[^/?#]*\.zip"


@F.pandas_udf(T.StringType())
def _resolve(base: pd.Series, ref: pd.Series) -> pd.Series:
    return pd.Series([None if r is None else urljoin(b or "", r) for b, r in zip(base, ref)])


def visible_html(html: Column) -> Column:
    """Markup without HTML comments and script blocks."""
    return F.regexp_replace(F.regexp_replace(html, _COMMENTS, ""), _SCRIPTS, "")


def extract_links(pages: DataFrame, pattern: str = ZIP_LINK_PATTERN) -> DataFrame:
    """One row per matching anchor href of each page, in page order.

    Columns: ``page_id``, ``position`` (1-based among matching anchors),
    ``href`` (``&amp;`` decoded), ``url`` (resolved against the page
    address) and ``year`` (the four digits naming the archive file).
    """
    quoted = F.regexp_extract_all(visible_html(F.col("html")), F.lit(_ANCHOR_HREF), 1)
    hrefs = F.transform(
        quoted, lambda q: F.replace(F.substring(q, 2, F.length(q) - 2), F.lit("&amp;"), F.lit("&"))
    )
    matching = F.filter(hrefs, lambda h: h.rlike(pattern))
    links = pages.select("page_id", "url", F.posexplode(matching).alias("pos", "href"))
    return links.select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "href",
        _resolve(F.col("url"), F.col("href")).alias("url"),
        F.regexp_extract("href", _YEAR_IN_NAME, 1).try_cast("int").alias("year"),
    )
