"""Column expressions for word shingles. Words are lowercased runs of letters and digits."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

from keepline.llm.frames import let

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def shingles(
    text_col: str,
    width: int,
    encode: Callable[[Column], Column] = lambda shingle: shingle,
) -> Column:
    """Return a text's shingles in order. Fewer than `width` words yield one shingle; no words yield an empty array."""

    def build_shingles(words: Column) -> Column:
        def build_shingle(start: Column) -> Column:
            return encode(
                concat_ws(" ", *(get(words, start + offset) for offset in range(width)))
            )

        starts = sequence(lit(0), greatest(size(words) - width, lit(0)))
        return transform(
            when(size(words) > 0, starts).otherwise(array()), build_shingle
        )

    return let(
        regexp_extract_all(lower(text_col), lit(_WORD_PATTERN), 0), build_shingles
    )
