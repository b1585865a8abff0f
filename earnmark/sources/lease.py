"""A lease-based distributed lock that coordinates runs through a shared folder."""

import logging
import random
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from earnmark.sources.filesystem import Folder

logger = logging.getLogger(__name__)

CLAIMS_DIR = "_claims"
EXPIRY_SECONDS = 120.0

# The holder treats its lease as expired before others can acquire it, so a commit can finish.
_SAFE_EXPIRY_FRACTION = 0.75


class StoreBusyError(RuntimeError):
    """Another run is writing to the store."""


@contextmanager
def lease(
    folder: Folder, wait: float = 0, expiry: float = EXPIRY_SECONDS
) -> Iterator[Callable[[], None]]:
    """Acquire an exclusive lease on ``folder``, or raise ``StoreBusyError`` after ``wait`` seconds.

    Each run writes its own claim file and then checks for competing claims. This requires no
    atomic file operations, so it also works on object stores. A heartbeat thread renews the
    lease; if the run is killed, the lease expires after ``expiry`` seconds.

    Yields a callback to invoke before publishing anything. It raises ``StoreBusyError`` if the
    lease has expired, since another run may have acquired it in the meantime.
    """
    claim_id = uuid.uuid4().hex
    deadline = (renewed_at := time.monotonic()) + wait
    while not _try_acquire_lease(folder, claim_id, expiry):
        if time.monotonic() >= deadline:
            raise StoreBusyError(f"another run is writing to {folder.path}")
        time.sleep(random.uniform(0.2, 1.0))
        renewed_at = time.monotonic()

    stop_event = threading.Event()

    def is_held() -> bool:
        return time.monotonic() - renewed_at < _SAFE_EXPIRY_FRACTION * expiry

    def check_lease() -> None:
        if not is_held():
            raise StoreBusyError(
                f"this run could not renew its claim on {folder.path} in time"
            )

    def renew_lease() -> None:
        nonlocal renewed_at
        while not stop_event.wait(expiry / 8) and is_held():
            started_at = time.monotonic()
            try:
                folder.write_text(f"{CLAIMS_DIR}/{claim_id}", claim_id)
            except Exception as error:
                logger.warning(
                    "renewing the claim on %s failed, retrying: %s", folder.path, error
                )
            else:
                renewed_at = started_at if is_held() else renewed_at

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield check_lease
    finally:
        stop_event.set()
        heartbeat_thread.join()
        folder.remove(f"{CLAIMS_DIR}/{claim_id}")


def _try_acquire_lease(folder: Folder, claim_id: str, expiry: float) -> bool:
    folder.write_text(f"{CLAIMS_DIR}/{claim_id}", claim_id)
    claim_mtimes = folder.modification_times(CLAIMS_DIR)
    now = claim_mtimes.pop(claim_id)
    if all(now - renewed_at > expiry for renewed_at in claim_mtimes.values()):
        return True
    folder.remove(f"{CLAIMS_DIR}/{claim_id}")
    return False
