"""Record rules applied when captured listings become landing records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host prefixed to a post's path to form its absolute URL.
DEFAULT_HOST = "https://forum.example"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def engagement(score: Column | str = "score", num_comments: Column | str = "num_comments") -> Column:
    """Net score plus comment count, each missing term counted as 0; can be negative."""
    return F.coalesce(_col(score), F.lit(0)).cast("long") + F.coalesce(_col(num_comments), F.lit(0)).cast("long")


def absolute_url(permalink: Column | str = "permalink", host: str = DEFAULT_HOST) -> Column:
    """Host plus the post path; a missing path gives the bare host."""
    return F.concat(F.lit(host), F.coalesce(_col(permalink), F.lit("")))
