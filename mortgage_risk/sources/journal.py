"""Resumable, checkpointed runs that load whole months into a set of history tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from itertools import count

from mortgage_risk.sources.log import CommitLog
from mortgage_risk.sources.store import Draft, Store

logger = logging.getLogger(__name__)


class RunJournal:
    """Tracks the runs of one owner in a store.

    A run writes all its tables to a draft and checkpoints that draft in the ``_<owner>`` directory
    after each step. After the last step, the tables and the list of months they contain are
    committed as one store version. The commit is atomic, so readers never see a partial run.
    """

    def __init__(self, store: Store, owner: str):
        self.store = store
        self.owner = owner

    def editions(self) -> dict[date, str]:
        """Map each published month, in order, to the start time of the run that last wrote it."""
        published = (self.store.note(self.owner) or {}).get("months", {})
        return {
            date.fromisoformat(month): published[month] for month in sorted(published)
        }

    def draft(self) -> Draft:
        """Create a draft for this owner. Of two concurrent drafts, only the first commit wins."""
        draft = Draft(self.store, self.owner)
        self.mark(draft, ())
        return draft

    def mark(self, draft: Draft, months: Iterable[date]) -> None:
        """Record the given months in the draft's metadata, to be published when it commits."""
        now = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        run_times = RunJournal(draft, self.owner).editions() | dict.fromkeys(
            months, now
        )
        published = {str(month): started_at for month, started_at in run_times.items()}
        draft.set_note(self.owner, {"run": now, "months": published})

    def run(
        self,
        months: Sequence[date],
        steps: Mapping[str, Callable[[Draft], None]],
        stop_after: str | None = None,
    ) -> None:
        """Run each step against a draft, then commit it. A resumed run skips completed steps.

        The run restarts from the first step if its draft conflicts with a later commit. A run
        cannot tell whether another is still active, so of two concurrent runs the later one takes
        over, and the earlier one fails as soon as it completes its current step.
        """
        if stop_after not in (None, *steps):
            raise ValueError(f"the steps are {', '.join(steps)}")
        log = CommitLog(self.store.spark, self.store.path(f"_{self.owner}"))
        last_version = log.last()
        month_keys = [str(month) for month in months]
        draft, completed = self._resumed(log.read(last_version), month_keys) or (
            self.draft(),
            [],
        )
        self.mark(draft, months)
        versions = count(last_version + 1)

        def save_checkpoint() -> None:
            progress = {"months": month_keys, "finished": completed}
            log.create(
                next(versions),
                progress | {"base": draft.edition, "changes": draft.changes},
            )

        save_checkpoint()
        for name, step in steps.items():
            if name not in completed:
                logger.info("%s: %s", self.owner, name)
                step(draft)
                completed.append(name)
                save_checkpoint()
            if name == stop_after:
                return
        draft.publish()

    def _resumed(
        self, entry: dict, months: list[str]
    ) -> tuple[Draft, list[str]] | None:
        """Return the draft and completed steps of an interrupted run of the same months, if any."""
        if not entry:
            return None
        draft = Draft(self.store.as_of(entry["base"]), self.owner, entry["changes"])
        # An already committed draft conflicts with its own commit, so it is never resumed.
        if draft.conflicts():
            return None
        if not set(entry["months"]) <= set(months):
            raise RuntimeError(
                f"finish the {self.owner} of {', '.join(entry['months'])} first"
            )
        return (draft, entry["finished"]) if entry["months"] == months else None
