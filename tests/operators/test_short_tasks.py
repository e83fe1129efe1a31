"""Test how the short-task wrapper configures its Python worker."""

import gc
import socket

from millrace.operators import short_tasks
from millrace.workspace import ship_package


def test_short_task_enables_tcp_nodelay_and_freezes_gc(spark):
    def get_worker_state(task_index: int) -> tuple[int, bool, bool]:
        open_sockets = [
            sock for sock in short_tasks._prepare_worker() if sock.fileno() >= 0
        ]
        nodelay_flags = [
            sock.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY)
            for sock in open_sockets
        ]
        return task_index, min(nodelay_flags) > 0, gc.get_freeze_count() > 1000

    ship_package(spark)
    states = (
        spark.sparkContext.range(3, numSlices=3)
        .map(short_tasks.wrap_short_task(get_worker_state))
        .collect()
    )
    assert states == [(task_index, True, True) for task_index in range(3)]
