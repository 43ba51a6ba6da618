-- The CRC-32 of the UTF-8 bytes of the value "text", bit by bit. 3988292384 is its polynomial.
xor(4294967295, list_reduce(
    list_transform(regexp_extract_all(hex(text), '..'), lambda pair: ('0x' || pair)::BIGINT),
    lambda crc, byte: list_reduce(
        range(8),
        lambda state, bit: xor(state >> 1, (state & 1) * 3988292384),
        xor(crc, byte)
    ),
    4294967295
))
