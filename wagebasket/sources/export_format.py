"""Parse and serialise the :mod:`wagebasket.sources.price_export` line format with Arrow."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagebasket.sources.price_export import FIELDS, ID_PATTERN, PRICE_PATTERN

HEADER = ";".join(FIELDS)
TYPES = dict(
    zip(
        FIELDS, (pa.decimal128(18, 2), pa.int64(), pa.string(), pa.date32(), pa.int64())
    )
)


def parse(lines: pa.Array) -> dict[str, pa.Array]:
    """Parse non-null ``lines`` into a ``status`` and typed fields (null unless ``loaded``)."""
    parts = pc.split_pattern(
        pc.binary_join_element_wise(lines, ";" * len(FIELDS), ""), ";"
    )
    trimmed = (pc.utf8_trim(pc.list_element(parts, i), " ") for i in range(len(FIELDS)))
    value, category, region, raw_date, outlet = (
        _null_unless(pc.not_equal(text, ""), text) for text in trimmed
    )
    dates = _parse_dates(raw_date)
    is_blank = _to_mask(pc.equal(pc.utf8_trim(lines, " "), ""))
    failure_masks = {
        "skipped": is_blank | _to_mask(pc.equal(value, FIELDS[0])),
        "bad_shape": _to_mask(
            pc.not_equal(pc.list_value_length(parts), 2 * len(FIELDS))
        ),
        "bad_value": _mismatch_mask(value, PRICE_PATTERN),
        "bad_id": _mismatch_mask(category, ID_PATTERN)
        | _mismatch_mask(outlet, ID_PATTERN),
        "bad_date": _to_mask(pc.and_(raw_date.is_valid(), dates.is_null())),
    }
    status_codes = np.select(
        list(failure_masks.values()), range(len(failure_masks)), len(failure_masks)
    )
    is_loaded = pa.array(status_codes == len(failure_masks))
    fields = pc.replace_substring(value, ",", "."), category, region, dates, outlet
    typed_fields = {
        name: _null_unless(is_loaded, field).cast(TYPES[name])
        for name, field in zip(FIELDS, fields)
    }
    return {
        "status": pa.array([*failure_masks, "loaded"]).take(status_codes),
        **typed_fields,
    }


def format_lines(prices: pa.RecordBatch) -> pa.Array:
    """Serialise each row to a line, raising ``ValueError`` if any row would not round-trip."""
    fields = {name: prices[name].cast(dtype) for name, dtype in TYPES.items()}
    strings = [field.cast(pa.string()) for field in fields.values()]
    lines = pc.binary_join_element_wise(*strings, ";", null_handling="replace")
    reparsed = parse(lines)
    is_invalid = _to_mask(pc.match_substring_regex(lines, "[\r\n]"))
    for name, field in fields.items():
        is_invalid |= _to_mask(field.is_valid()) & ~_to_mask(
            pc.equal(field, reparsed[name])
        )
    if is_invalid.any():
        raise ValueError(
            f"the export format can't carry {lines[is_invalid.argmax()].as_py()!r}"
        )
    return lines


def _parse_dates(strings: pa.Array) -> pa.Array:
    """Parse yyyy-mm-dd strings, returning null for malformed or invalid dates."""
    is_well_formed = _to_mask(
        pc.match_substring_regex(strings, r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    )
    digits = pc.if_else(is_well_formed, pc.replace_substring(strings, "-", ""), "0")
    yyyymmdd = digits.cast(pa.int64()).to_numpy()
    year = yyyymmdd // 10_000
    month = yyyymmdd // 100 % 100
    day = yyyymmdd % 100
    months = np.datetime64("0000-01") + (year * 12 + month - 1)
    dates = months.astype("datetime64[D]") + (day - 1)
    is_valid = (
        (year > 0)
        & (month >= 1)
        & (month <= 12)
        & (dates.astype(months.dtype) == months)
    )
    return pa.array(dates, pa.date32(), mask=~is_valid)


def _mismatch_mask(strings: pa.Array, pattern: str) -> np.ndarray:
    return _to_mask(pc.invert(pc.match_substring_regex(strings, pattern)))


def _to_mask(condition: pa.Array) -> np.ndarray:
    return condition.fill_null(False).to_numpy(zero_copy_only=False)


def _null_unless(condition: pa.Array, values: pa.Array) -> pa.Array:
    return pc.if_else(condition, values, pa.scalar(None, values.type))
