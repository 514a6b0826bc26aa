"""Reference baseline JPEG decoder following ITU-T T.81, used to validate the library's decoder."""

import struct
from itertools import product

import numpy as np

ZIGZAG_ORDER = sorted(
    range(64), key=lambda i: (sum(divmod(i, 8)), i if sum(divmod(i, 8)) % 2 else -i)
)
DCT_BASIS = (
    np.cos(np.outer(2 * np.arange(8) + 1, np.arange(8)) * np.pi / 16)
    * np.r_[0.5**0.5, np.ones(7)]
    / 2
)

# Converts luma and the two zero-centered chroma values to RGB.
YCBCR_TO_RGB = np.array([[1, 0, 1.402], [1, -0.344136, -0.714136], [1, 1.772, 0]])

QUANTIZERS = 0xDB
CODES = 0xC4
FRAME = 0xC0
SCAN = 0xDA


def _parse_segments(content):
    """Return the concatenated payloads per marker through the scan header, and the entropy-coded data after it."""
    payloads, offset = {}, 2
    while SCAN not in payloads:
        marker, length = struct.unpack_from(">xBH", content, offset)
        payloads[marker] = (
            payloads.get(marker, b"") + content[offset + 4 : offset + 2 + length]
        )
        offset += 2 + length
    return payloads, content[offset:]


def _parse_huffman_tables(payload):
    tables, data = {}, iter(payload)
    for table_id in data:
        tables[table_id], code = {}, 0
        for length, count in enumerate([next(data) for _ in range(16)], 1):
            tables[table_id].update(
                {f"{code + i:0{length}b}": next(data) for i in range(count)}
            )
            code = 2 * (code + count)
    return tables


def _decode_symbol(bits, table):
    code = ""
    while code not in table:
        code += next(bits)
    return table[code]


def _decode_amplitude(bits, size):
    value = int("0" + "".join(next(bits) for _ in range(size)), 2)
    return value if 2 * value >= 1 << size else value - (1 << size) + 1


def _decode_coefficients(bits, dc_table, ac_table):
    """Decode a block's coefficients in zigzag order. The DC coefficient is a delta from the previous block's."""
    coefficients = [_decode_amplitude(bits, _decode_symbol(bits, dc_table))]
    while len(coefficients) < 64 and (symbol := _decode_symbol(bits, ac_table)):
        coefficients += [0] * (symbol >> 4) + [_decode_amplitude(bits, symbol & 15)]
    return np.pad(coefficients, (0, 64 - len(coefficients)))


def _upsample_rows(plane, factor, size):
    """Upsample each row to ``size`` values by linear interpolation between sample centres."""
    sample_indices = np.arange(-(-size // factor))
    return np.array(
        [
            np.interp(
                (np.arange(size) + 0.5) / factor - 0.5,
                sample_indices,
                row[sample_indices],
            )
            for row in plane
        ]
    )


def decode(content):
    """Decode a complete JPEG without restart markers into a (height, width, 3) RGB array."""
    payloads, scan_data = _parse_segments(content)
    bits = iter(
        "".join(f"{byte:08b}" for byte in scan_data.replace(b"\xff\0", b"\xff"))
    )
    huffman_tables = _parse_huffman_tables(payloads[CODES])
    quant_tables = {
        row[0]: row[1:] for row in np.array(list(payloads[QUANTIZERS])).reshape(-1, 65)
    }
    height, width, n_components = struct.unpack_from(">xHHB", payloads[FRAME])
    sampling_factors = (
        [divmod(byte, 16) for byte in payloads[FRAME][7::3]]
        if n_components > 1
        else [(1, 1)]
    )
    luma_h, luma_v = sampling_factors[0]
    mcu_rows = -(-height // (8 * luma_v))
    mcu_columns = -(-width // (8 * luma_h))
    planes = [
        np.zeros((mcu_rows, v, 8, mcu_columns, h, 8)) for h, v in sampling_factors
    ]
    dc_predictors = [0] * n_components
    for row, column, component in product(
        range(mcu_rows), range(mcu_columns), range(n_components)
    ):
        dc_table_id, ac_table_id = divmod(payloads[SCAN][2 + 2 * component], 16)
        for y, x in np.ndindex(sampling_factors[component][::-1]):
            coefficients = _decode_coefficients(
                bits, huffman_tables[dc_table_id], huffman_tables[16 + ac_table_id]
            )
            block = np.zeros(64)
            coefficients[0] = dc_predictors[component] = (
                dc_predictors[component] + coefficients[0]
            )
            block[ZIGZAG_ORDER] = (
                coefficients * quant_tables[payloads[FRAME][8 + 3 * component]]
            )
            planes[component][row, y, :, column, x, :] = (
                DCT_BASIS @ block.reshape(8, 8) @ DCT_BASIS.T
            ).clip(-128, 127)
    upsampled_planes = [
        _upsample_rows(
            _upsample_rows(plane.reshape(mcu_rows * v * 8, -1), luma_h // h, width).T,
            luma_v // v,
            height,
        ).T
        for plane, (h, v) in zip(planes, sampling_factors)
    ]
    return (
        (np.stack(upsampled_planes, axis=-1) @ YCBCR_TO_RGB[:, :n_components].T + 128)
        .round()
        .clip(0, 255)
    )
