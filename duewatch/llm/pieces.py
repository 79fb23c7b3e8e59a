"""Pre-tokenization for byte-level tokenizers. Merges never cross pre-token boundaries."""

import re

import regex

_PRETOKENIZE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"""
# Code points of letters and digits added after Unicode 16, the version supported by the `tokenizers` library.
_POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


class PreTokenizer:
    """Split text into pre-tokens using the Unicode 16 letter and digit classes.

    Letters and digits added in later versions are treated as punctuation, which requires a slower pattern.
    """

    def __init__(self):
        newer_ranges = "".join(
            "-".join(chr(int(endpoint, 16)) for endpoint in span.split("-"))
            for span in _POST_UNICODE_16_RANGES.split()
        )
        # The leading wide range rejects most characters quickly, so the many narrow ranges are rarely checked.
        self._recent = re.compile(
            f"[{newer_ranges[0]}-{newer_ranges[-1]}](?<=[{newer_ranges}])"
        )
        self._plain = regex.compile(
            _PRETOKENIZE_PATTERN.format(letter=r"\p{L}", digit=r"\p{N}")
        )
        letter, digit = (rf"[\p{{{category}}}--[{newer_ranges}]]" for category in "LN")
        self._strict = regex.compile(
            _PRETOKENIZE_PATTERN.format(letter=letter, digit=digit), regex.V1
        )

    def __call__(self, text: str) -> list[str]:
        use_fast_path = text.isascii() or not self._recent.search(text)
        return (self._plain if use_fast_path else self._strict).findall(
            text, concurrent=False
        )
