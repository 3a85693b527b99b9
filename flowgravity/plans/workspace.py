"""Job input and output locations, and staleness tracking for materialized tables."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowgravity import __version__, settings
from flowgravity.runtime import run_concurrently, new_scratch_dir, scratch_scope
from flowgravity.sources.inputs import read_source, source_fingerprint
from flowgravity.sources.tables import Table


@dataclass(frozen=True)
class Stage:
    """A materialized table definition. ``build`` takes one DataFrame per input (a source name or upstream stage)."""

    name: str
    build: Callable[..., DataFrame]
    inputs: Sequence[Stage | str]
    key: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    presorted: bool = False


def digest(fingerprints: Iterable[str]) -> str:
    """Hash input fingerprints into a short tag."""
    return hashlib.sha256("\n".join(fingerprints).encode()).hexdigest()[:16]


class Workspace:
    """Manages a job's input and output directories.

    Each materialized stage is tagged with a hash of the inputs, settings and library version it was built from.
    It is reused until one of them changes, which lets interrupted runs resume and jobs share results.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark, self.data_dir = spark, data_dir
        self._out_dir = str(out_dir).rstrip("/") if out_dir else None
        self._locks: dict[str, threading.Lock] = {}

    def path(self, name: str) -> str:
        """Return the path of a subdirectory of the output directory."""
        with self._lock(""):
            self._out_dir = self._out_dir or new_scratch_dir(self.spark, "tables")
        return f"{self._out_dir}/{name}"

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)

    def table(self, stage: Stage) -> Table:
        path = self.path(stage.name)
        return Table(
            self.spark,
            path,
            stage.key,
            cluster_by=stage.cluster_by,
            presorted=stage.presorted,
        )

    def tag(self, *inputs: Stage | str) -> str:
        """Return a tag identifying the current state of the given sources and materialized stages."""
        return digest(map(self._state, inputs))

    def is_current(self, node: Stage | str) -> bool:
        """Return whether a stage and all its upstream stages are materialized and up to date."""
        if isinstance(node, str):
            return True
        if self._out_dir is None:
            return False
        table = self.table(node)
        return (
            table.exists()
            and all(map(self.is_current, node.inputs))
            and table.has(self.tag(*node.inputs))
        )

    def compute(self, node: Stage | str) -> DataFrame:
        """Read a stage's table if it is up to date; otherwise build its DataFrame without writing the table."""
        if isinstance(node, str):
            return self.source(node)
        return (
            self.table(node).read()
            if self.is_current(node)
            else node.build(*map(self.compute, node.inputs))
        )

    def load(self, stage: Stage) -> DataFrame:
        """Read a stage's table, materializing it first if it is missing or stale."""
        self.ensure(stage)
        return self.table(stage).read()

    def rebuild(self, stage: Stage) -> DataFrame:
        """Overwrite a stage's table using up-to-date inputs and read it back."""
        self.ensure(stage, force=True)
        return self.table(stage).read()

    def ensure(self, *stages: Stage, force: bool = False) -> None:
        """Concurrently materialize the given stages that are missing or stale, or all of them if ``force`` is set."""
        run_concurrently(
            self.spark, *(partial(self._ensure, stage, force) for stage in stages)
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table that has no downstream stages and read it back."""
        table = Table(self.spark, self.path(name))
        table.replace(df)
        return table.read()

    def _ensure(self, stage: Stage, force: bool) -> None:
        self.ensure(*(dep for dep in stage.inputs if isinstance(dep, Stage)))
        with self._lock(stage.name), scratch_scope():
            table = self.table(stage)
            tag = self.tag(*stage.inputs)
            if force or not table.has(tag):
                input_dfs = (
                    self.source(dep) if isinstance(dep, str) else self.table(dep).read()
                    for dep in stage.inputs
                )
                table.replace(stage.build(*input_dfs), tag)

    def _state(self, node: Stage | str) -> str:
        if isinstance(node, str):
            config = {
                name: value for name, value in vars(settings).items() if name.isupper()
            }
            return f"{source_fingerprint(self.spark, self.data_dir, node)} {__version__} {config}"
        return str(self.table(node).latest())

    def _lock(self, name: str) -> threading.Lock:
        return self._locks.setdefault(name, threading.Lock())
