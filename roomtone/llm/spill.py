"""Disk-backed arrays and a priority queue for data that does not fit in a task's memory."""

import io
import struct
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import numpy as np

# A queue spills to disk once it has buffered more than this many blocks of tuples.
_BUFFERED_BLOCKS = 8

# On-disk extent header: the offset and row count of the band's next extent, or zeros if none.
_LINK_FORMAT = "<qq"


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable sort order of integer keys, several times faster than ``argsort``."""
    index_bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


@dataclass(frozen=True)
class Workspace:
    """A task's spill directory (``folder``) and number of items processed at a time (``block``).

    Spill files are anonymous and are deleted on close or process exit, so a lost executor leaves
    no files behind and a retried task starts from a clean state. If ``folder`` is not set,
    everything stays in memory.
    """

    folder: str | None
    block: int

    def file(self) -> BinaryIO:
        """Create an empty temporary file."""
        return tempfile.TemporaryFile(dir=self.folder) if self.folder else io.BytesIO()

    def array(self, length: int, dtype: np.dtype) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it is longer than one block."""
        if length <= self.block or not self.folder:
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def mapped(self, file: BinaryIO, dtype: np.dtype) -> np.ndarray:
        """Return the contents of a `file` as a read-only array. The file must not be empty."""
        file.flush()
        file.seek(0)
        if not self.folder:
            return np.frombuffer(file.read(), dtype)
        return np.asarray(np.memmap(file, dtype, "r"))

    def blocks(self, length: int, start: int = 0) -> list[slice]:
        """Split the index range ``[start, length)`` into consecutive block-sized slices."""
        return [
            slice(i, min(i + self.block, length))
            for i in range(start, length, self.block)
        ]


class _Extent(NamedTuple):
    offset: int
    rows: int


class BandQueue:
    """A disk-backed min-priority queue of integer tuples, keyed by the first field, FIFO on ties.

    Keys below the band being drained must not be pushed. The ascending ``bounds`` partition the
    keys into bands, each of which must cover a single key or receive at most about one block of
    tuples. A band's extents form an on-disk linked list, with only its head and tail in memory.
    """

    def __init__(
        self, bounds: np.ndarray, fields: int, dtype: np.dtype, workspace: Workspace
    ):
        self._bounds = bounds
        self._fields = fields
        self._dtype = dtype
        self._space = workspace
        self._first_on_disk: dict[int, _Extent] = {}
        self._last_on_disk: dict[int, _Extent] = {}
        self._in_memory: dict[int, deque[np.ndarray]] = defaultdict(deque)
        self._buffered = 0
        self._file = workspace.file()

    def __enter__(self) -> "BandQueue":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def push(self, *fields: np.ndarray) -> None:
        """Enqueue tuples, passed as one array per field and already sorted by the first field."""
        tuples = np.array(fields, self._dtype)
        offsets = np.searchsorted(tuples[0], self._bounds)
        for band in np.flatnonzero(offsets[1:] > offsets[:-1]).tolist():
            self._in_memory[band].append(tuples[:, offsets[band] : offsets[band + 1]])
        self._buffered += tuples.shape[1]
        if self._buffered > _BUFFERED_BLOCKS * self._space.block:
            self._flush()

    def _flush(self) -> None:
        for band, chunks in self._in_memory.items():
            if chunks:
                tuples = np.concatenate(chunks, axis=1)
                for block in self._space.blocks(tuples.shape[1]):
                    self._write(band, tuples[:, block])
        self._in_memory.clear()
        self._buffered = 0

    def _write(self, band: int, tuples: np.ndarray) -> None:
        extent = _Extent(self._file.seek(0, io.SEEK_END), tuples.shape[1])
        self._file.write(struct.pack(_LINK_FORMAT, 0, 0) + tuples.tobytes())
        if band in self._first_on_disk:
            self._file.seek(self._last_on_disk[band].offset)
            self._file.write(struct.pack(_LINK_FORMAT, *extent))
        else:
            self._first_on_disk[band] = extent
        self._last_on_disk[band] = extent

    def _holds(self, band: int) -> bool:
        return band in self._first_on_disk or bool(self._in_memory.get(band))

    def _oldest(self, band: int) -> np.ndarray:
        if band not in self._first_on_disk:
            return self._in_memory[band].popleft()
        extent = self._first_on_disk.pop(band)
        self._file.seek(extent.offset)
        next_extent = _Extent(
            *struct.unpack(_LINK_FORMAT, self._file.read(struct.calcsize(_LINK_FORMAT)))
        )
        if next_extent.rows:
            self._first_on_disk[band] = next_extent
        tuples = np.empty((self._fields, extent.rows), self._dtype)
        self._file.readinto(tuples)
        return tuples

    def drain(self) -> Iterator[tuple[np.ndarray, int]]:
        """Yield batches in key order, each with the minimum key that may be pushed afterwards.

        A single-key band is yielded one block at a time and accepts new tuples while draining.
        A multi-key band is yielded as one batch.
        """
        for band, (low, high) in enumerate(pairwise(self._bounds.tolist())):
            is_multi_key = high - low > 1
            while self._holds(band):
                chunks, num_rows = [], 0
                while self._holds(band) and (
                    is_multi_key or num_rows < self._space.block
                ):
                    chunks.append(self._oldest(band))
                    num_rows += chunks[-1].shape[1]
                tuples = np.concatenate(chunks, axis=1)
                if is_multi_key:
                    tuples = tuples.take(stable_argsort(tuples[0]), axis=1)
                yield tuples, high if is_multi_key else low
