"""Small dense linear algebra as Spark SQL expressions.

Matrices are ``array<array<double>>`` in row-major order and vectors are
``array<double>``. Every function here returns the text of one SQL
expression over its arguments (themselves SQL text: a column name or an
expression); wrap the result in ``F.expr``. Parsing one text is one call
into the JVM, where building the same tree from ``Column`` objects costs a
call per arithmetic node, which dominates planning for the unrolled forms.

Per-model work (the inverse) uses higher-order array functions; per-candidate
work (dot products, quadratic forms) is unrolled into plain arithmetic on
indexed elements so it compiles into whole-stage code.
"""

from __future__ import annotations

import itertools

_names = itertools.count()


def _var(prefix: str = "v") -> str:
    """A fresh lambda variable name, so nested expressions never shadow one another."""
    return f"_{prefix}{next(_names)}"


def _at(arr: str, i) -> str:
    return f"get({arr}, {i})"


def _cell(m: str, i, j) -> str:
    return f"get(get({m}, {i}), {j})"


def let(value: str, body) -> str:
    """Evaluate ``value`` once and pass it to ``body`` (a function of the variable name)."""
    v = _var("let")
    return f"get(transform(array({value}), {v} -> {body(v)}), 0)"


def vector_ok(v: str, d: int) -> str:
    """True when ``v`` holds exactly ``d`` non-null values (false, never null)."""
    x = _var()
    return f"coalesce(size({v}) = {d} AND forall({v}, {x} -> {x} IS NOT NULL), false)"


def matrix_ok(m: str, d: int) -> str:
    """True when ``m`` is ``d`` rows of ``d`` non-null cells (false, never null)."""
    r, x = _var("r"), _var()
    return (f"coalesce(size({m}) = {d} AND forall({m}, {r} -> {r} IS NOT NULL "
            f"AND size({r}) = {d} AND forall({r}, {x} -> {x} IS NOT NULL)), false)")


def is_symmetric(m: str, d: int) -> str:
    """Every cell equals its mirror; meaningful only when ``matrix_ok``."""
    i, j = _var("i"), _var("j")
    return (f"forall(sequence(0, {d - 1}), {i} -> forall(sequence(0, {d - 1}), "
            f"{j} -> {_cell(m, i, j)} = {_cell(m, j, i)}))")


def identity(d: int) -> str:
    rows = ["array(" + ", ".join("1D" if i == j else "0D" for j in range(d)) + ")"
            for i in range(d)]
    return "array(" + ", ".join(rows) + ")"


def zeros(d: int) -> str:
    return "array(" + ", ".join("0D" for _ in range(d)) + ")"


#: A pivot below this share of the matrix's largest cell is rounding noise.
PIVOT_NOISE = 1e-14


def _gj_step(acc: str, k: str, d: int) -> str:
    """One Gauss-Jordan step with partial pivoting on the augmented ``[A | I]``.

    A pivot that is only rounding noise counts as 0. Otherwise the determinant
    of a singular matrix would grow with its cells until it passed for a real one.
    """
    m, det = f"{acc}.m", f"{acc}.det"
    r = _var("r")
    # Pivot: the row at or below k with the largest |m[r][k]|.
    pivot_row = (f"array_max(transform(sequence({k}, {d - 1}), "
                 f"{r} -> named_struct('a', abs({_cell(m, r, k)}), 'r', {r}))).r")

    def after_swap(p: str) -> str:
        row, i = _var("row"), _var("i")
        swapped = (f"transform({m}, ({row}, {i}) -> CASE WHEN {i} = {k} THEN {_at(m, p)} "
                   f"WHEN {i} = {p} THEN {_at(m, k)} ELSE {row} END)")

        def eliminate(s: str) -> str:
            piv = _cell(s, k, k)
            noise = f"abs({piv}) <= {PIVOT_NOISE}D * {acc}.largest"
            sign = f"CASE WHEN {noise} THEN 0D WHEN {p} = {k} THEN 1D ELSE -1D END"
            new_det = f"{det} * {piv} * {sign}"
            v = _var()
            row_k = f"transform({_at(s, k)}, {v} -> try_divide({v}, {piv}))"

            def reduce_rows(rk: str) -> str:
                row2, i2, a, b = _var("row"), _var("i"), _var("a"), _var("b")
                reduced = (f"transform({s}, ({row2}, {i2}) -> CASE WHEN {i2} = {k} THEN {rk} "
                           f"ELSE zip_with({row2}, {rk}, ({a}, {b}) -> "
                           f"{a} - {_at(row2, k)} * {b}) END)")
                return f"named_struct('m', {reduced}, 'det', {new_det}, 'largest', {acc}.largest)"

            return let(row_k, reduce_rows)

        return let(swapped, eliminate)

    return let(pivot_row, after_swap)


def inverse_and_det(a: str, d: int) -> str:
    """``struct(inv, det)`` of a d x d matrix by Gauss-Jordan elimination.

    Partial pivoting keeps the elimination stable for any invertible input.
    A matrix that is singular up to rounding gives ``det`` 0 (or null) and an
    unusable ``inv``; the caller decides usability from ``det``. The input must be ``matrix_ok``.
    """
    row, i, j = _var("row"), _var("i"), _var("j")
    augmented = (f"transform({a}, ({row}, {i}) -> concat({row}, transform(sequence(0, {d - 1}), "
                 f"{j} -> IF({i} = {j}, 1D, 0D))))")
    acc, k, x = _var("acc"), _var("k"), _var()
    largest = f"array_max(transform(flatten({a}), {x} -> abs({x})))"
    done = (f"aggregate(sequence(0, {d - 1}), "
            f"named_struct('m', {augmented}, 'det', 1D, 'largest', {largest}), "
            f"({acc}, {k}) -> {_gj_step(acc, k, d)})")

    def split(g: str) -> str:
        r = _var("r")
        inv = f"transform({g}.m, {r} -> slice({r}, {d + 1}, {d}))"
        return f"named_struct('inv', {inv}, 'det', {g}.det)"

    return let(done, split)


def least_pivot(a: str, d: int) -> str:
    """The smallest pivot of a symmetric matrix when each step takes the largest one left.

    No cell exceeds the largest pivot of a positive semidefinite matrix, so a
    step at most quadruples an error that all cells start with. A true pivot of
    0 therefore stays below ``4 ** (d - 1)`` times that error.
    """
    acc, step = _var("acc"), _var("step")

    def eliminate(k: str) -> str:
        pivot = _cell(f"{acc}.m", k, k)
        row, x, j = _var("row"), _var(), _var("j")
        rest = (f"transform({acc}.m, {row} -> transform({row}, ({x}, {j}) -> "
                f"{x} - {_at(row, k)} * coalesce(try_divide({_cell(f'{acc}.m', k, j)}, {pivot}), 0D)))")
        return f"named_struct('m', {rest}, 'least', least({acc}.least, {pivot}))"

    i = _var("i")
    largest = (f"array_max(transform(sequence(0, {d - 1}), {i} -> "
               f"named_struct('a', {_cell(f'{acc}.m', i, i)}, 'i', {i}))).i")
    return (f"aggregate(sequence(1, {d}), named_struct('m', {a}, 'least', double('infinity')), "
            f"({acc}, {step}) -> {let(largest, eliminate)}).least")


def mat_vec(m: str, v: str) -> str:
    """``m @ v`` for an array matrix and array vector."""
    row, a, b, s, x = _var("row"), _var("a"), _var("b"), _var("s"), _var()
    return (f"transform({m}, {row} -> aggregate(zip_with({row}, {v}, ({a}, {b}) -> {a} * {b}), "
            f"0D, ({s}, {x}) -> {s} + {x}))")


def dot_unrolled(a: str, b: str, d: int) -> str:
    """``a . b`` written out term by term (compiles to plain arithmetic)."""
    return "(" + " + ".join(f"{_at(a, i)} * {_at(b, i)}" for i in range(d)) + ")"


def quad_form_weights(m: str, d: int) -> str:
    """The weights of ``x' m x`` for a symmetric ``m``: one per pair ``i <= j``."""
    cells = [_cell(m, i, j) if i == j else f"2D * {_cell(m, i, j)}" for i, j in upper_pairs(d)]
    return "array(" + ", ".join(cells) + ")"


def quad_form_unrolled(x: str, weights: str, d: int) -> str:
    """``x' m x`` from ``quad_form_weights``, written out row by row.

    Half the terms of the full matrix: a longer expression would make a
    method that the JVM refuses to compile.
    """
    at = {pair: k for k, pair in enumerate(upper_pairs(d))}
    rows = []
    for i in range(d):
        row = " + ".join(f"{_at(weights, at[i, j])} * {_at(x, j)}" for j in range(i, d))
        rows.append(f"{_at(x, i)} * ({row})")
    return "(" + " + ".join(rows) + ")"


def euclidean_distance(a: str, b: str) -> str:
    x, y, s, z = _var(), _var("y"), _var("s"), _var("z")
    return (f"sqrt(aggregate(zip_with({a}, {b}, ({x}, {y}) -> ({x} - {y}) * ({x} - {y})), "
            f"0D, ({s}, {z}) -> {s} + {z}))")


def rounded(v: str, decimals: int) -> str:
    """``round(v, decimals)`` of a double in plain arithmetic.

    ``round`` goes through decimal text. Only values near a tie, and those too large
    to be scaled safely, still need that.
    """
    unit, scaled = f"1e{decimals}D", f"({v} * 1e{decimals}D)"
    safe = f"abs({v}) < 1e{12 - decimals}D AND abs({scaled} - floor({scaled}) - 0.5D) > 1e-3D"
    return f"CASE WHEN {safe} THEN floor({scaled} + 0.5D) / {unit} ELSE round({v}, {decimals}) END"


def add_outer_rounded(m: str, x: str, d: int, decimals: int) -> str:
    """``m + x x'`` with rounded cells, written out cell by cell for use on many rows."""
    rows = ["array(" + ", ".join(rounded(f"({_cell(m, i, j)} + {_at(x, i)} * {_at(x, j)})", decimals)
                                 for j in range(d)) + ")" for i in range(d)]
    return "array(" + ", ".join(rows) + ")"


def round_matrix(m: str, decimals: int) -> str:
    r, v = _var("r"), _var()
    return f"transform({m}, {r} -> transform({r}, {v} -> round({v}, {decimals})))"


def round_vector(v: str, decimals: int) -> str:
    x = _var()
    return f"transform({v}, {x} -> round({x}, {decimals}))"


def add_matrices(a: str, b: str) -> str:
    ra, rb, x, y = _var("ra"), _var("rb"), _var(), _var("y")
    return f"zip_with({a}, {b}, ({ra}, {rb}) -> zip_with({ra}, {rb}, ({x}, {y}) -> {x} + {y}))"


def add_vectors(a: str, b: str) -> str:
    x, y = _var(), _var("y")
    return f"zip_with({a}, {b}, ({x}, {y}) -> {x} + {y})"


def outer(x: str, w: str = "1D") -> str:
    """``w * x x'``."""
    xi, xj = _var("xi"), _var("xj")
    return f"transform({x}, {xi} -> transform({x}, {xj} -> ({w}) * {xi} * {xj}))"


def scale(v: str, w: str) -> str:
    x = _var()
    return f"transform({v}, {x} -> ({w}) * {x})"


def flatten_cells(m: str) -> str:
    """``array<struct<i, j, value>>`` with 1-based indices, for publishing cells."""
    row, i, v, j = _var("row"), _var("i"), _var(), _var("j")
    return (f"flatten(transform({m}, ({row}, {i}) -> transform({row}, ({v}, {j}) -> "
            f"named_struct('i', CAST({i} + 1 AS INT), 'j', CAST({j} + 1 AS INT), "
            f"'value', {v}))))")


def upper_pairs(d: int) -> list[tuple[int, int]]:
    """Index pairs (i, j) with i <= j: the cells a symmetric matrix needs."""
    return [(i, j) for i in range(d) for j in range(i, d)]


def symmetric_from_upper(cells: dict[tuple[int, int], str], d: int) -> str:
    """Build a full symmetric matrix from its upper-triangle cell expressions."""
    rows = ["array(" + ", ".join(cells[(min(i, j), max(i, j))] for j in range(d)) + ")"
            for i in range(d)]
    return "array(" + ", ".join(rows) + ")"
