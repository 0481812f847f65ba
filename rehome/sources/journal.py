"""Write-ahead journal for crash-safe, exactly-once changes across multiple file-based tables."""

import json
import logging
import uuid
from abc import abstractmethod
from collections.abc import Sequence
from urllib.parse import quote

from rehome.files import FileSystem
from rehome.operators.changes import Changes
from rehome.runtime import run_concurrently
from rehome.sources.base import Store

log = logging.getLogger(__name__)

STEPS = "_steps.json"
READY = "_READY"
DONE = "_DONE"
STAGED = "staged"

# Cannot collide with a batch name, because URL encoding escapes the leading "+".
UNNAMED_BATCH = "+change"


class JournaledStore(Store):
    """A non-transactional store that keeps a write-ahead journal in a directory alongside its tables.

    A batch's output is first staged where readers cannot see it. A journal entry then records the idempotent steps
    that publish it. Entries marked ready but not done are replayed the next time any session opens the target
    for writing.
    """

    @abstractmethod
    def journal_folder(self) -> str:
        """Return the journal directory, which must be stable across runs."""

    @abstractmethod
    def _stage(self, changes: Changes, staging_dir: str) -> dict:
        """Stage the changes, hidden from readers, in the new ``staging_dir`` or elsewhere. Return the publish step."""

    @abstractmethod
    def _take_step(self, step: dict, again: bool) -> None:
        """Publish staged rows. ``again`` indicates a replay, where the step may already be partly or fully applied."""

    def apply(self, batch: Sequence[Changes], name: str | None = None) -> None:
        entry = self._new_entry(name)
        steps = run_concurrently(
            self.spark,
            lambda changes: self._stage(
                changes, f"{entry}/{STAGED}/{changes.table.name}"
            ),
            batch,
        )
        self._commit(entry, steps)
        self._journal_files().remove(f"{entry}/{STAGED}")

    def has_applied(self, name: str) -> bool:
        fs = self._journal_files()
        return any(
            fs.exists(f"{entry}/{DONE}")
            for entry in self._entries(quote(name, safe=""))
        )

    def finish_stopped(self) -> None:
        for entry, steps in self._stopped().items():
            log.warning("finishing the stopped change in %s", entry)
            self._carry_out(entry, steps, again=True)

    def _new_entry(self, name: str | None = None) -> str:
        return f"{self.journal_folder()}/{UNNAMED_BATCH if name is None else quote(name, safe='')}.{uuid.uuid4().hex}"

    def _commit(self, entry: str, steps: list[dict]) -> None:
        fs = self._journal_files()
        fs.write_text(f"{entry}/{STEPS}", json.dumps(steps))
        fs.write_text(f"{entry}/{READY}")
        self._carry_out(entry, steps, again=False)

    def _carry_out(self, entry: str, steps: list[dict], again: bool) -> None:
        run_concurrently(self.spark, lambda step: self._take_step(step, again), steps)
        self._journal_files().write_text(f"{entry}/{DONE}")

    def _stopped(self) -> dict[str, list[dict]]:
        fs = self._journal_files()
        return {
            entry: json.loads(fs.read_text(f"{entry}/{STEPS}"))
            for entry in self._entries()
            if not fs.exists(f"{entry}/{DONE}") and fs.exists(f"{entry}/{READY}")
        }

    def _entries(self, label: str | None = None) -> list[str]:
        journal_dir = self.journal_folder()
        names = self._journal_files().children(journal_dir)
        return [
            f"{journal_dir}/{name}"
            for name in names
            if label in (None, name.rpartition(".")[0])
        ]

    def _journal_files(self) -> FileSystem:
        return FileSystem(self.spark, self.journal_folder())
