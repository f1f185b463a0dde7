"""32-bit MurmurHash3 string hash as a Spark column expression.

Earlier merge outputs keyed each token with ``scala.util.hashing.MurmurHash3
.stringHash``: MurmurHash3 x86_32 over the UTF-16 code units of the text,
taken two at a time as ``(first << 16) + second``, an odd last unit mixed as
the tail, and the unit count as the length.  Reproducing it lets new output be
matched to old output.  The expression works on unsigned 32-bit values held in
longs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of MurmurHash3 x86_32 and the seed Scala uses for strings.
STRING_SEED = 0xF7CA7FD2
C1 = 0xCC9E2D51
C2 = 0x1B873593
MIX_ADD = 0xE6546B64
FMIX1 = 0x85EBCA6B
FMIX2 = 0xC2B2AE35
MASK32 = 0xFFFFFFFF


def _lit(v: int) -> Column:
    return F.lit(v).cast("long")


def _mul32(a: Column, b: int) -> Column:
    """The low 32 bits of ``a * b``; with ``b`` taken as a signed number, the product fits a long."""
    return (a * _lit(b - (1 << 32) if b >= 1 << 31 else b)).bitwiseAND(_lit(MASK32))


def _rotl32(x: Column, r: int) -> Column:
    return F.shiftleft(x, r).bitwiseOR(F.shiftright(x, 32 - r)).bitwiseAND(_lit(MASK32))


def _let(value: Column, fn) -> Column:
    """Evaluate ``value`` once and apply ``fn`` to it (a one-element transform)."""
    return F.element_at(F.transform(F.array(value), fn), 1)


def _xor_shifted(x: Column, r: int) -> Column:
    return x.bitwiseXOR(F.shiftright(x, r))


def murmur3_string_hash(text: Column) -> Column:
    """Signed 32-bit hash of ``text`` widened to bigint; null for null text.

    Spark interprets lambda functions node by node.  So only values that are
    costly and used more than once are bound to lambda variables.
    """
    hexed = F.hex(F.encode(text, "UTF-16BE"))

    def step(h: Column, k: Column) -> Column:
        return (_rotl32(h.bitwiseXOR(k), 13) * _lit(5) + _lit(MIX_ADD)).bitwiseAND(_lit(MASK32))

    def per_text(hx: Column) -> Column:
        units = (F.length(hx) / 4).cast("long")
        pairs = F.regexp_extract_all(hx, F.lit(".{1,8}"), 0)
        k = F.transform(pairs, lambda b: _mul32(F.conv(b, 16, 10).cast("long"), C1))
        k = F.transform(k, lambda x: _mul32(_rotl32(x, 15), C2))

        def folded(k: Column) -> Column:
            h = F.aggregate(F.slice(k, 1, F.shiftright(units, 1).cast("int")), _lit(STRING_SEED), step)
            last = F.when(units.bitwiseAND(_lit(1)) == 1, F.element_at(k, -1)).otherwise(_lit(0))
            return h.bitwiseXOR(last).bitwiseXOR(units)

        h = _let(_let(k, folded), lambda x: _mul32(_xor_shifted(x, 16), FMIX1))
        h = _let(h, lambda x: _mul32(_xor_shifted(x, 13), FMIX2))
        # The last two steps turn the unsigned value into the signed one.
        return _let(h, lambda x: _xor_shifted(x, 16).bitwiseXOR(_lit(1 << 31)) - _lit(1 << 31))

    return F.when(text.isNull(), F.lit(None).cast("long")).otherwise(_let(hexed, per_text))
