"""Brute-force compound tokenizer that tries each token type at each position, longest match first."""

import re

from tests.plain.common import runs


def is_word(text):
    return runs(text) == [text]


def is_host(text):
    *labels, tld = text.split(".")
    return (
        labels
        and re.fullmatch("[a-z]{2,}", tld)
        and all(re.fullmatch("[a-z0-9][a-z0-9_-]*", x) for x in labels)
    )


def email(text):
    user, _, host = text.partition("@")
    return re.fullmatch("[a-z0-9][a-z0-9._-]*", user) and is_host(host) and [text]


def web_address(text):
    netloc, slash, url_path = text.partition("/")
    if is_host(re.sub(r":[0-9]+\Z", "", netloc)) and (
        not slash or re.fullmatch(r'[^\s"<>]+', url_path, re.ASCII)
    ):
        return [text, netloc, slash + url_path] if slash else [text]


def path(text):
    root, *segments = text.split("/")
    parts = [
        root,
        *(part for segment in segments for part in re.split("[._-]", segment)),
    ]
    return (
        segments and all(part.isascii() and is_word(part) for part in parts) and [text]
    )


def hyphenated(text):
    parts = text.split("-")
    return (
        len(parts) > 1
        and all(is_word(part) and not part.isdecimal() for part in parts)
        and [text, *parts]
    )


def number(text):
    match = re.fullmatch(r"([+-]?[0-9]+(\.[0-9]+)*)(e[+-]?[0-9]+)?", text)
    return match and not match[1].isdigit() and [text]


def word(text):
    return is_word(text) and [text]


def read_first_token(text):
    """Return the tokens matched at the start of the text and the number of characters consumed.

    Only number tokens may be followed directly by an alphanumeric character.
    """
    for matcher in (email, web_address, path, hyphenated, number, word):
        for end in range(len(text), 0, -1):
            if (matcher is number or not is_word(text[end : end + 1])) and (
                tokens := matcher(text[:end])
            ):
                return tokens, end
    return [], 1


def compound_runs(text):
    tokens = []
    for remaining in re.sub(r"\b[a-z]+://", " ", text).split(" "):
        while remaining:
            matched_tokens, length = read_first_token(remaining)
            tokens = tokens + matched_tokens
            remaining = remaining[length:]
    return tokens
