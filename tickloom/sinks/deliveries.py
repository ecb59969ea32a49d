"""Delivery tracking that lets readers skip files from in-progress or interrupted deliveries."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column

from tickloom.sinks.versions import VersionedDocument
from tickloom.storage import SharedPath

_DELIVERY_PREFIX = "delivery-"


@dataclass(frozen=True)
class DeliverySnapshot:
    """A point-in-time count of started deliveries, with the file prefix of each unfinished one.

    Readers take a snapshot before listing any directory, so deliveries that land during the read are
    hidden entirely. Files without a delivery prefix come from other writers and are always visible.
    """

    begun: int = 0
    unfinished: dict[str, str] = field(default_factory=dict)

    def shows(self, file_name: str) -> bool:
        is_after_snapshot = file_name.startswith(
            _DELIVERY_PREFIX
        ) and file_name >= _format_delivery_prefix(self.begun)
        return not is_after_snapshot and not file_name.startswith(
            tuple(self.unfinished.values())
        )

    def shown(self, file_name: Column) -> Column:
        """Return :meth:`shows` as a Column predicate, which Spark uses to prune files before opening any."""
        is_hidden = file_name.startswith(_DELIVERY_PREFIX) & (
            file_name >= _format_delivery_prefix(self.begun)
        )
        for prefix in self.unfinished.values():
            is_hidden |= file_name.startswith(prefix)
        return ~is_hidden


class DeliveryRegistry:
    """Assigns sequence numbers to deliveries under one root and records when each is complete."""

    def __init__(self, folder: SharedPath) -> None:
        self._folder = folder

    def current(self) -> DeliverySnapshot:
        return DeliverySnapshot(**VersionedDocument(self._folder).latest() or {})

    def begin(self, delivery: str) -> str:
        """Register the delivery and return its file prefix, which is stable until the delivery finishes."""

        def mark_started(snapshot: DeliverySnapshot) -> DeliverySnapshot:
            if delivery in snapshot.unfinished:
                return snapshot
            return DeliverySnapshot(
                snapshot.begun + 1,
                {
                    **snapshot.unfinished,
                    delivery: _format_delivery_prefix(snapshot.begun),
                },
            )

        return self._change(mark_started).unfinished[delivery]

    def finish(self, delivery: str) -> None:
        def mark_finished(snapshot: DeliverySnapshot) -> DeliverySnapshot:
            return DeliverySnapshot(
                snapshot.begun,
                {
                    name: prefix
                    for name, prefix in snapshot.unfinished.items()
                    if name != delivery
                },
            )

        self._change(mark_finished)

    def _change(
        self, update_fn: Callable[[DeliverySnapshot], DeliverySnapshot]
    ) -> DeliverySnapshot:
        """Apply ``update_fn`` to the latest snapshot with optimistic concurrency, retrying on conflict."""
        document = VersionedDocument(self._folder)
        while True:
            updated_snapshot = update_fn(DeliverySnapshot(**document.latest() or {}))
            with suppress(FileExistsError):
                document.publish(asdict(updated_snapshot))
                return updated_snapshot


def _format_delivery_prefix(sequence_number: int) -> str:
    return f"{_DELIVERY_PREFIX}{sequence_number:012d}-"
