"""Online best-fit bin packing with a bounded number of open windows (Csirik and Johnson, 2001)."""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

from tillhouse.llm.kernels.encoding import TOKEN_ID_DTYPE

_REMAINING_CAPACITY_KEY = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes | memoryview

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        ids = memoryview(self.ids)
        offset = length * TOKEN_ID_DTYPE.itemsize
        return self._replace(ids=ids[:offset]), self._replace(
            start=self.start + length, ids=ids[offset:]
        )


@dataclass
class Window:
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> Piece | None:
        """Append as much of the piece as fits and return the remainder, if any."""
        head, remainder = (
            piece.cut(self.room) if piece.length > self.room else (piece, None)
        )
        self.pieces.append(head)
        self.room -= head.length
        return remainder


class BestFitPacker:
    """Packs pieces into fixed-length windows. ``open`` holds the open windows by ascending remaining capacity."""

    def __init__(self, length: int, open_windows: int, max_padding: int):
        self.open: list[Window] = []
        self._length = length
        self._limit = open_windows
        self._max_padding = max_padding

    def place(self, piece: Piece | None) -> Iterator[Window]:
        """Add a piece to the fullest window with enough capacity, and yield any windows closed as a result.

        If it fits nowhere and the open-window limit is reached, the fullest window is closed. The piece is split only
        if it is longer than a window, or to fill a window that would otherwise close with more than ``max_padding``.
        """
        while piece is not None:
            best_idx = bisect_left(self.open, piece.length, key=_REMAINING_CAPACITY_KEY)
            if best_idx < len(self.open):
                window = self.open.pop(best_idx)
            elif len(self.open) < self._limit or piece.length >= self._length:
                window = Window(self._length)
            elif self.open[0].room <= self._max_padding:
                yield self.open.pop(0)
                continue
            else:
                window = self.open.pop(0)
            piece = window.add(piece)
            if window.room:
                insort(self.open, window, key=_REMAINING_CAPACITY_KEY)
            else:
                yield window

    def drain(self) -> Iterator[Window]:
        """Flush all open windows, repeatedly repacking the emptiest into the others until at most one remains."""
        while len(self.open) > 1:
            emptiest = self.open.pop()
            self._limit = len(self.open)
            for piece in emptiest.pieces:
                yield from self.place(piece)
        if self.open:
            yield self.open.pop()
