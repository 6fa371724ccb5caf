"""Path and file-name expressions for activity files in a landing folder.

The landing layout is ``<root>/rider_id=<id>/<NAME>``; a file is an activity
candidate only directly inside a rider folder and when NAME ends in ``.fit`` in any
letter case. Names keep their exact case and symbols.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridewire.functions.columns import as_column

IN_PROGRESS_NAME = "inProgressActivity.fit"

RIDER_FOLDER_PREFIX = "rider_id="


def file_basename(path: Column | str) -> Column:
    """Last path segment, the identity of a file within its folder."""
    return F.substring_index(as_column(path), "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Name of the folder that directly holds the file."""
    return F.substring_index(F.substring_index(as_column(path), "/", -2), "/", 1)


def rider_from_path(path: Column | str) -> Column:
    """Rider id from the ``rider_id=N`` folder that holds the file; null elsewhere."""
    parent = parent_folder(path)
    rider_text = F.substring(parent, len(RIDER_FOLDER_PREFIX) + 1, 1 << 20)
    return F.when(parent.startswith(RIDER_FOLDER_PREFIX), rider_text.try_cast("bigint"))


def is_activity_candidate(path: Column | str) -> Column:
    """True for a ``.fit`` file (any letter case) directly inside a rider folder."""
    p = as_column(path)
    # Java's (?i) without UNICODE_CASE folds ASCII letters only, which is the intent.
    return parent_folder(p).startswith(RIDER_FOLDER_PREFIX) & file_basename(p).rlike(r"(?i)\.fit$")
