"""Immutable, versioned directories with atomic commits for models and incremental tables.

Every write goes to a new directory, which becomes visible only once its version's commit file
references it. That file can be created only once. A failed job therefore leaves an uncommitted
directory that readers ignore, and if two writers use the same version number, one of them fails.
Existing versions are never modified or deleted.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from offercast.sources import filesystem

log = logging.getLogger(__name__)

_COMMITS_DIR = "_commits"


class ConflictError(RuntimeError):
    """Raised when a commit fails because another writer committed the same version first."""


@dataclass(frozen=True)
class Version:
    number: int
    kind: str
    path: str


def iter_versions_desc(
    spark: SparkSession, root: str, after: int = 0, upto: int | None = None
) -> Iterator[Version]:
    """Yield the versions in ``(after, upto]``, newest first, reading commit files lazily."""
    for number in sorted(_numbers(spark, root), reverse=True):
        if after < number and (upto is None or number <= upto):
            dir_name = filesystem.read_text(spark, _commit_path(root, number))
            yield Version(number, dir_name.split("-")[1], f"{root}/{dir_name}")


def get_latest_version(spark: SparkSession, root: str) -> int:
    """Return the latest committed version number, or 0 if there is none."""
    return max(_numbers(spark, root), default=0)


def get_latest_path(spark: SparkSession, root: str, upto: int | None = None) -> str:
    for version in iter_versions_desc(spark, root, upto=upto):
        return version.path
    raise FileNotFoundError(f"nothing has been saved completely at {root}")


@contextmanager
def new_version(
    spark: SparkSession, root: str, kind: str, number: int | None = None
) -> Iterator[str]:
    """Yield an output directory and commit it as a new version if the block succeeds.

    Raises ConflictError if the version number already exists at commit time.
    """
    number = get_latest_version(spark, root) + 1 if number is None else number
    dir_name = f"{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
    yield f"{root}/{dir_name}"
    staged_commit_path = f"{root}/{dir_name}/_commit"
    filesystem.write_text(spark, staged_commit_path, dir_name)
    try:
        filesystem.publish(spark, staged_commit_path, _commit_path(root, number))
    except FileExistsError as exc:
        raise ConflictError(
            f"another job has written version {number} of {root}"
        ) from exc
    log.info("Committed %s/%s", root, dir_name)


def _numbers(spark: SparkSession, root: str) -> list[int]:
    names = filesystem.children(spark, f"{root}/{_COMMITS_DIR}")
    return [int(name) for name in names if name.isdecimal()]


def _commit_path(root: str, number: int) -> str:
    return f"{root}/{_COMMITS_DIR}/{number:010d}"
