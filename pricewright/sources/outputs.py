"""Versioned outputs, replaced at a stable path so that readers never see a partial run.

Each run is staged in the hidden sibling directory ``.<name>.runs`` and committed with two renames:
the previous version moves into that history directory, then the staged version moves to the output
path. A directory with several outputs is committed as a unit, and its manifest lists them.

A run that fails before its commit leaves the output unchanged. A run killed between the two renames
leaves the path missing, never a mix of versions; this library's readers then fall back to the
previous version in the history, and the next run restores it first. Previous versions are retained
for rollback. Renames are atomic on HDFS and mounted file systems, but are copies on object stores.
Concurrent writers to the same output are not supported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from pricewright.sources.storage import StoragePath

MANIFEST = "_MANIFEST.json"

_RUN_ID_DIGITS = 6
_RUN_DIR_GLOB = "[0-9]" * _RUN_ID_DIGITS
_STAGED, _REPLACED = "staged", "replaced"


@dataclass(frozen=True)
class VersionedOutput:
    """An output file or directory at ``place``, with one directory per run under ``history``."""

    place: StoragePath
    history: StoragePath

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> VersionedOutput:
        output_path = StoragePath.of(spark, path)
        return cls(output_path, output_path.sibling(f".{output_path.name}.runs"))

    def part(self, name: str) -> VersionedOutput:
        """Return a separately versioned subdirectory, with its history outside this output."""
        return VersionedOutput(self.place / name, self.history / name)

    def current(self) -> StoragePath:
        """Return the path of the latest committed version."""
        return self._displaced() or self.place

    def manifest(self) -> dict:
        """Read a directory's manifest: ``run`` number, ``finished`` time and ``outputs`` sizes."""
        return (self.current() / MANIFEST).read_json()

    def earlier(self) -> list[str]:
        """Return the paths of previous versions, in the order they were replaced."""
        backup_paths = (
            run_dir / _REPLACED for run_dir in self.history.children(_RUN_DIR_GLOB)
        )
        return [str(path) for path in backup_paths if path.exists()]

    @contextmanager
    def staged(
        self, outputs: Iterable[str] = (), header: bytes | None = None
    ) -> Iterator[str]:
        """Yield a staging path and commit it if the block succeeds.

        A staged directory must contain all the named ``outputs`` when the block exits. To guard
        against mistyped paths, only an empty directory or a previous output is replaced. A file
        counts as a previous output if it starts with ``header``.
        """
        self._put_back()
        self._refuse_foreign(header)
        run_dir = self._new_run()
        staging_path = run_dir / _STAGED
        yield str(staging_path)
        if not staging_path.is_file():
            manifest = {
                "run": int(run_dir.name),
                "finished": datetime.now(UTC).isoformat(timespec="seconds"),
                "outputs": {name: (staging_path / name).size() for name in outputs},
            }
            (staging_path / MANIFEST).write_json(manifest | staging_path.size())
        self._refuse_foreign(header)
        self._commit(run_dir)

    def roll_back(self) -> None:
        """Restore the previous version and retain the current one in the history."""
        self._put_back()
        if not (backup_paths := self.earlier()):
            raise ValueError(f"{self.place} has no earlier output")
        run_dir = self._new_run()
        StoragePath.of(run_dir.spark, backup_paths[-1]).move_to(run_dir / _STAGED)
        self._commit(run_dir)

    def _commit(self, run_dir: StoragePath) -> None:
        try:
            if self.place.exists():
                self.place.move_to(run_dir / _REPLACED)
            (run_dir / _STAGED).move_to(self.place)
        finally:
            self._put_back()

    def _put_back(self) -> None:
        if backup_path := self._displaced():
            backup_path.move_to(self.place)

    def _displaced(self) -> StoragePath | None:
        """Return the previous version's path if the last commit stopped between its two renames."""
        if self.place.exists() or not (run_dir := self._last_run()):
            return None
        return (
            run_dir / _REPLACED
            if (run_dir / _STAGED).exists() and (run_dir / _REPLACED).exists()
            else None
        )

    def _last_run(self) -> StoragePath | None:
        return next(self.history.children(_RUN_DIR_GLOB, last_first=True), None)

    def _new_run(self) -> StoragePath:
        last_run = self._last_run()
        run_dir = (
            self.history
            / f"{int(last_run.name) + 1 if last_run else 1:0{_RUN_ID_DIGITS}d}"
        )
        run_dir.make_folder()
        return run_dir

    def _refuse_foreign(self, header: bytes | None) -> None:
        output_path, reason = self.place, None
        if output_path.is_file():
            if header is None or output_path.read_start(len(header)) not in (
                header,
                b"",
            ):
                reason = "it is another kind of file"
        elif (output_path / MANIFEST).exists():
            if output_path.size()["files"] > self.manifest()["files"] + 1:
                reason = "files have been added to it"
        elif child := next(output_path.children(last_first=True), None):
            reason = f"it holds {child.name!r}"
        if reason:
            raise ValueError(f"{output_path} is not an earlier output: {reason}")
