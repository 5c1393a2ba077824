"""Reference tokenization using textbook AES-128 (FIPS 197), independent of the JVM implementation."""

import base64
from functools import cache, reduce
from operator import xor

from feedworks.plans.defaults import SAMPLE_KEY


@cache
def _gf_multiply(a, b):
    product = 0
    while b:
        product ^= a if b & 1 else 0
        a = (a << 1) ^ (0x11B if a & 0x80 else 0)
        b = b >> 1
    return product


def _substitute(byte):
    inverse = next(
        (candidate for candidate in range(256) if _gf_multiply(byte, candidate) == 1), 0
    )
    return reduce(
        xor,
        ((inverse << shift | inverse >> (8 - shift)) & 0xFF for shift in range(5)),
        0x63,
    )


_SBOX = [_substitute(byte) for byte in range(256)]
_INVERSE_SBOX = [_SBOX.index(byte) for byte in range(256)]


@cache
def _expand_key(key):
    words = [list(key.encode()[start : start + 4]) for start in range(0, 16, 4)]
    round_constant = 1
    while len(words) < 44:
        word = words[-1]
        if len(words) % 4 == 0:
            word = [_SBOX[byte] for byte in word[1:] + word[:1]]
            word[0], round_constant = word[0] ^ round_constant, _gf_multiply(
                round_constant, 2
            )
        words.append(list(map(xor, words[-4], word)))
    return [sum(words[start : start + 4], []) for start in range(0, 44, 4)]


def _mix_columns(state, coefficients):
    return [
        reduce(
            xor,
            (
                _gf_multiply(state[i // 4 * 4 + (i + offset) % 4], coefficient)
                for offset, coefficient in enumerate(coefficients)
            ),
        )
        for i in range(16)
    ]


def _encrypt_block(block, keys):
    state = list(map(xor, block, keys[0]))
    for round_no in range(1, 11):
        state = [_SBOX[state[i * 5 % 16]] for i in range(16)]
        state = list(
            map(
                xor,
                _mix_columns(state, (2, 3, 1, 1)) if round_no < 10 else state,
                keys[round_no],
            )
        )
    return bytes(state)


def _decrypt_block(state, keys):
    for round_no in range(10, 0, -1):
        state = list(map(xor, state, keys[round_no]))
        state = _mix_columns(state, (14, 11, 13, 9)) if round_no < 10 else state
        state = [_INVERSE_SBOX[state[i * 13 % 16]] for i in range(16)]
    return bytes(map(xor, state, keys[0]))


def _apply_ecb(block_fn, data, key):
    return b"".join(
        block_fn(data[start : start + 16], _expand_key(key))
        for start in range(0, len(data), 16)
    )


@cache
def token(text, key=SAMPLE_KEY):
    if text is None:
        return None
    data = text.encode() if isinstance(text, str) else text
    padding = 16 - len(data) % 16
    return base64.b64encode(
        _apply_ecb(_encrypt_block, data + bytes([padding]) * padding, key)
    ).decode()


@cache
def reveal(stored, key=SAMPLE_KEY):
    try:
        data = _apply_ecb(_decrypt_block, base64.b64decode(stored), key)
        text = data[: -data[-1]].decode()
    except (TypeError, ValueError, IndexError):
        return None
    return text if token(text, key) == stored else None
