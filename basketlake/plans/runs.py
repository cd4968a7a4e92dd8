"""Step status tracking that lets an interrupted pipeline run resume."""

import logging
from collections.abc import Callable, Mapping
from time import monotonic

from basketlake.functions.times import now
from basketlake.session import map_concurrently
from basketlake.sources.lake import Lake

log = logging.getLogger(__name__)

# Stages by name, in execution order. Steps within a stage are independent and depend only on earlier stages.
Stages = Mapping[str, Mapping[str, Callable[[], object]]]


class RunTracker:
    """Executes a run's steps and records their status in files under ``_runs/NAME``."""

    def __init__(self, lake: Lake, name: str):
        self._files = lake.files
        self._path = lake.path("_runs", name)

    def execute(self, stages: Stages, stop_after: str | None = None) -> None:
        """Run unfinished steps stage by stage. A failed step aborts the run once the stage's other steps have ended."""
        if stop_after is not None and stop_after not in stages:
            raise ValueError(
                f"unknown stage {stop_after!r}; the stages are {', '.join(stages)}"
            )
        for stage, steps in stages.items():
            pending = [
                (step, action)
                for step, action in steps.items()
                if self.status(step) != "finished"
            ]
            map_concurrently(lambda pending_step: self._attempt(*pending_step), pending)
            if stage == stop_after:
                return

    def status(self, step: str) -> str:
        """Return the step's status: ``finished``, ``failed`` or ``pending``."""
        recorded_states = (
            state
            for state in ("finished", "failed")
            if self._files.exists(self._file(step, state))
        )
        return next(recorded_states, "pending")

    def _file(self, step: str, state: str) -> str:
        return f"{self._path}/{step}.{state}.json"

    def _attempt(self, step: str, action: Callable[[], object]) -> None:
        start_time = monotonic()
        try:
            action()
        except Exception as error:
            self._files.write_json(
                self._file(step, "failed"), {"at": now(), "error": str(error)}
            )
            raise
        elapsed_seconds = round(monotonic() - start_time, 1)
        self._files.commit_json(
            self._file(step, "finished"), {"at": now(), "seconds": elapsed_seconds}
        )
        log.info("%s finished in %s s", step, elapsed_seconds)
