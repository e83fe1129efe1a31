"""Reduce the overhead of millisecond Python tasks, which iterative training runs by the thousand.

Two fixed costs of a reused Python worker would dominate their runtime. Nagle's algorithm buffers
the last bytes to and from the JVM until earlier ones are acknowledged, and delayed ACKs add 40 ms.
The worker also runs garbage collection over all its loaded modules after each task. Neither affects
the results.
"""

import gc
import socket
from collections.abc import Callable
from contextlib import suppress
from functools import cache, partial
from typing import Any
from weakref import WeakSet

_LOW_LATENCY_TCP_OPTIONS = [
    getattr(socket, name)
    for name in ("TCP_NODELAY", "TCP_QUICKACK")
    if hasattr(socket, name)
]


def wrap_short_task(work: Callable) -> Callable:
    """Wrap a function for ``RDD.map`` over one item per partition to avoid TCP and GC overhead."""
    return partial(_run, work)


def _run(work: Callable, item: Any) -> Any:
    for sock in _prepare_worker():
        for option in _LOW_LATENCY_TCP_OPTIONS:
            # Closed sockets and Unix domain sockets do not support these options.
            with suppress(OSError):
                sock.setsockopt(socket.IPPROTO_TCP, option, 1)
    return work(item)


@cache
def _prepare_worker() -> WeakSet:
    """Exclude existing objects from garbage collection and return the worker's sockets."""
    sockets = WeakSet(obj for obj in gc.get_objects() if type(obj) is socket.socket)
    gc.freeze()
    return sockets
