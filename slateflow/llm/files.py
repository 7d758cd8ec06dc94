"""Binary files in the shared folder, opened from inside tasks."""

from __future__ import annotations

import json
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def create(folder: str, name: str, suffix: str):
    """``(path, stream)`` of a new file; every attempt of a task gets its own path."""
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}{suffix}"
    store, local = fs.FileSystem.from_uri(path)
    store.create_dir(local.rpartition("/")[0], recursive=True)
    return path, store.open_output_stream(local)


def remove(path: str) -> None:
    """Delete a file that the calling task created and no longer needs."""
    store, local = fs.FileSystem.from_uri(path)
    store.delete_file(local)


def open_for_reading(path: str):
    """A file that can be read at any offset."""
    store, local = fs.FileSystem.from_uri(path)
    return store.open_input_file(local)


def read_range(source, start: int, length: int) -> bytes:
    source.seek(start)
    data = source.read(length)
    if len(data) != length:
        raise EOFError(f"{length} bytes wanted at {start}, {len(data)} found")
    return data


def write_arrays(out, arrays: dict[str, np.ndarray]) -> None:
    """Store named arrays one after the other, aligned, behind a table of contents."""
    contents, at = {}, 0
    for name, array in arrays.items():
        contents[name] = [array.dtype.str, len(array), at]
        at += -(-array.nbytes // 64) * 64
    head = json.dumps(contents).encode()
    out.write(len(head).to_bytes(8, "little") + head + bytes(-(len(head) + 8) % 64))
    for array in arrays.values():
        out.write(array.tobytes() + bytes(-array.nbytes % 64))
    out.close()


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file; from a mounted folder they are memory-mapped, not read."""
    store, local = fs.FileSystem.from_uri(path)
    source = pa.memory_map(local) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(local)
    data = source.read_buffer(source.size())
    n_head = int.from_bytes(data[:8].to_pybytes(), "little")
    contents = json.loads(data[8:8 + n_head].to_pybytes())
    start = -(-(n_head + 8) // 64) * 64
    return {name: np.frombuffer(data, kind, n, start + at) for name, (kind, n, at) in contents.items()}


def replace_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays to exactly ``path``, so that a repeated task leaves the same file."""
    folder, _, name = path.rpartition("/")
    written, out = create(folder, name, ".new")
    write_arrays(out, arrays)
    store, local = fs.FileSystem.from_uri(written)
    store.move(local, fs.FileSystem.from_uri(path)[1])
