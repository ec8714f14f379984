"""Lease-based locking that enforces a single writer per table across processes and machines."""

import logging
import random
import threading
import time
from dataclasses import dataclass
from typing import Self

from py4j.protocol import Py4JError

from flagfall.runtime.folders import Folder, ManagedPath

log = logging.getLogger(__name__)


class TableBusy(RuntimeError):
    """Raised when another writer holds the table's lease, may have taken it over, or has an unfinished write."""


@dataclass(frozen=True)
class LeaseTimeouts:
    """Lease timeouts in seconds: ``lifetime`` is the TTL between renewals, and ``patience`` the acquire timeout."""

    lifetime: float = 60
    patience: float = 3600


class Lease:
    """A lease backed by a lock file and renewed by a heartbeat thread.

    A writer creates its own lock file and proceeds only if it then finds no other unexpired lock, which guarantees
    mutual exclusion. A killed process's lock expires and is ignored, so no cleanup is required.
    """

    def __init__(self, folder: Folder, terms: LeaseTimeouts) -> None:
        self._folder = folder
        self._terms = terms
        self._claim = ManagedPath(folder, "writer")
        self._renewed = 0.0
        self._released = threading.Event()
        self._heartbeat = threading.Thread(target=self._keep_fresh, daemon=True)

    def __enter__(self) -> Self:
        deadline = time.monotonic() + self._terms.patience
        while not self._try_to_claim():
            if time.monotonic() >= deadline:
                raise TableBusy(f"another writer holds {self._folder.path}")
            time.sleep(random.uniform(0, self._terms.lifetime / 20))
        self._heartbeat.start()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._released.set()
        self._heartbeat.join()
        self._claim.remove()

    def confirm(self) -> None:
        """Raise ``TableBusy`` if the lease has ever expired, since another writer may have acquired it."""
        if self._lapsed():
            raise TableBusy(f"the lease in {self._folder.path} has lapsed")

    def _lapsed(self) -> bool:
        return time.monotonic() - self._renewed > self._terms.lifetime

    def _try_to_claim(self) -> bool:
        self._renewed = time.monotonic()
        self._folder.touch(self._claim.name)
        lock_mtimes = self._folder.modification_times()
        now = lock_mtimes.pop(self._claim.name)
        if all(
            now - renewed_at > self._terms.lifetime
            for renewed_at in lock_mtimes.values()
        ):
            return True
        self._claim.remove()
        return False

    def _keep_fresh(self) -> None:
        while not self._released.wait(self._terms.lifetime / 4) and not self._lapsed():
            renewal_started_at = time.monotonic()
            try:
                self._folder.touch(self._claim.name)
            except Py4JError:
                log.warning(
                    "could not renew the lease in %s", self._folder.path, exc_info=True
                )
                continue
            if not self._lapsed():
                self._renewed = renewal_started_at
