"""Count file and directory opens by any process under a directory tree, using Linux inotify."""

import ctypes
import os
import struct
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

# Watch close events too, because the kernel coalesces consecutive identical events.
_OPENED = 0x20
_CLOSED = 0x10
_IS_FOLDER = 0x40000000
_INOTIFY_EVENT = struct.Struct("iIII")


@contextmanager
def counting_opens(root: Path, folders: bool = False) -> Iterator[Counter]:
    """Yield a counter of file opens (directory opens if `folders` is set) by relative path, populated on exit."""
    libc = ctypes.CDLL(None)
    if not hasattr(libc, "inotify_init1"):
        pytest.skip("Counting openings needs inotify")
    directories = [root, *(path for path in root.rglob("*") if path.is_dir())]
    open_counts = Counter()
    with open(libc.inotify_init1(os.O_NONBLOCK), "rb", buffering=0) as events:
        watches = {
            libc.inotify_add_watch(
                events.fileno(), bytes(path), _OPENED | _CLOSED
            ): path
            for path in directories
        }
        yield open_counts
        data = events.read(1 << 22) or b""
    while data:
        watch_descriptor, mask, _, length = _INOTIFY_EVENT.unpack_from(data)
        name = data[_INOTIFY_EVENT.size : _INOTIFY_EVENT.size + length].rstrip(b"\0")
        data = data[_INOTIFY_EVENT.size + length :]
        if name and mask & _OPENED and bool(mask & _IS_FOLDER) == folders:
            open_counts[
                str((watches[watch_descriptor] / name.decode()).relative_to(root))
            ] += 1
