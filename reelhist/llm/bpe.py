"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text state machine."""

from __future__ import annotations

import array
import codecs
import json
import string
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhist.llm.common import prepare, text_or_empty

_CACHED = 200_000
_NEVER = 1 << 60
_BLOCK = 1 << 16

# What stands at a token's first and at its last symbol while merges build it, each with the rank that ends it.
Grown = tuple[tuple[tuple[str, int], ...], tuple[tuple[str, int], ...]]


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones as they are, the rest from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


_LETTER_OF = {byte: letter for letter, byte in byte_letters().items()}


def in_byte_letters(text: str) -> str:
    return text if text.isascii() else text.encode().decode("latin-1").translate(_LETTER_OF)


def plain_letters(word: str) -> bool:
    """Whether all are letters below U+0100: composed as they stand, and lower-cased one by one."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0100")


class WordCoder:
    """Codes a text word by word, remembering recent words, where the coding allows it.

    It does where white space only parts words and leaves no trace, which two short texts
    tell.  A few more tell whether case and closing punctuation can be taken apart.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        apart = encode("AbÉ") == encode("abé") and encode("abé.,") == encode("abé") + encode(".,") and \
            encode("ab***") == encode("ab") + encode("***")

        class Seen(dict):
            def __missing__(self, word: str) -> bytes:
                body = word.rstrip(string.punctuation) if apart else ""
                if body and (body != word or not word.islower()) and plain_letters(body):
                    code = self[body.lower()]
                    if body != word:
                        code += self[word[len(body):]]
                else:
                    code = encode(word)
                self[word] = code
                return code

        self.encode, self.seen = encode, Seen()
        self.by_word = encode(" a \n b. ") == encode("a") + encode("b.") and encode(" ") == b""

    def __call__(self, text: str) -> bytes:
        if not self.by_word:
            return self.encode(text)
        if len(self.seen) > 2 * _CACHED:
            self.seen.clear()
        return b"".join(map(self.seen.__getitem__, text.replace("\n", " ").split(" ")))


class BpeTransducer:
    """Encodes with the vocabulary and merges of a ``tokenizers`` file, one symbol at a time.

    A token sequence is the merge list's result exactly when each token, and each pair
    of neighbours, is what the merges make of its own characters.  So each prefix of a
    word has one possible last token, found by looking back over the longest token.
    That is all the lookahead needed: a token is emitted as soon as every prefix end in
    that window has it on its path.  Memory does not grow with the word.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        model = json.loads(definition)["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {p: i for i, p in enumerate(pairs)}
        self.lookahead = max((len(self.symbols(a + b)) for a, b in pairs), default=1)
        self.specials = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.lowers = self.pieces("AbÉ") == [in_byte_letters("abé")]
        self._grown: dict[str, Grown | None] = {}
        self._apart: dict[tuple[str, str], bool] = {}

    def symbols(self, token: str) -> list[str]:
        """The characters of a token; a word's last one carries the end mark."""
        if self.end and token.endswith(self.end) and token != self.end:
            body = token[:-len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(token)

    def merge(self, parts: list[str], least: int = 1) -> list[str]:
        """Apply the merges to a few symbols, lowest rank first, leftmost first, until ``least`` parts remain."""
        parts, rank_of = list(parts), self.ranks.get
        ranks = [rank_of(p, _NEVER) for p in zip(parts, parts[1:])]
        while len(parts) > least and (rank := min(ranks)) < _NEVER:
            at = ranks.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), _NEVER)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), _NEVER)
        return parts

    def grown(self, token: str) -> Grown | None:
        """How a token grows at its first and at its last symbol; None if the merges don't make it of its symbols."""
        if token in self._grown:
            return self._grown[token]
        symbols, found = self.symbols(token), None
        if len(symbols) == 1:
            found = ((token, _NEVER),), ((token, _NEVER),)
        elif token in self.vocab:
            halves = self.merge(symbols, least=2)
            rank = self.ranks.get(tuple(halves))
            if rank is not None:
                (*first, (head, _)), (*last, (tail, _)) = self.grown(halves[0])[0], self.grown(halves[1])[1]
                found = (*first, (head, rank), (token, _NEVER)), (*last, (tail, rank), (token, _NEVER))
        self._grown[token] = found
        return found

    def fits(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart: no merge joins their edges before these grow further."""
        ends, starts, rank_of = self._grown[left][1], self._grown[right][0], self.ranks.get
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            rank = rank_of((a, b), _NEVER)
            if rank < a_until and rank <= b_until:
                return False
            if a_until > b_until:
                j += 1
            elif a_until < _NEVER:
                i += 1
            else:
                return True

    def tokens(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word, emitted once no later symbol can change them."""
        recent, n, emitted = "", 0, ""  # the symbols not emitted yet, their number, the token before them
        last: dict[int, tuple[str, int]] = {}
        for symbol in symbols:
            recent += symbol
            n += 1
            if n > 2 * self.lookahead:
                ends = [{cut for cut, _ in self._path(recent, n, end, emitted, last)}
                        for end in range(n - self.lookahead + 1, n + 1)]
                cut = max(set.intersection(*ends), default=0)
                if cut:
                    out = [token for _, token in self._path(recent, n, cut, emitted, last)][::-1]
                    yield from out
                    recent, n, emitted, last = recent[cut:], n - cut, out[-1], {}
        yield from [token for _, token in self._path(recent, n, n, emitted, last)][::-1]

    def _path(self, recent: str, n: int, end: int, emitted: str, last: dict) -> list[tuple[int, str]]:
        """Tokens of the first ``end`` symbols with their ends, the last one first."""
        path = []
        while end:
            token, start = last.get(end) or self._last(recent, n, end, emitted, last)
            path.append((end, token))
            end = start
        return path

    def _last(self, recent: str, n: int, end: int, emitted: str, last: dict) -> tuple[str, int]:
        """The last token of the first ``end`` symbols and where it starts; other prefixes are judged as needed."""
        vocab, apart = self.vocab, self._apart
        stop = end if end < n else len(recent)  # a word's last symbol carries the end mark
        for start in range(max(0, end - self.lookahead), end):
            token = recent[start:stop]
            if (token in vocab or start == end - 1) and self.grown(token):
                before = emitted
                if start:
                    before = (last.get(start) or self._last(recent, n, start, emitted, last))[0]
                    if not before:
                        continue
                if before:
                    fit = apart.get((before, token))
                    if fit is None:
                        if len(apart) >= _CACHED:
                            apart.clear()
                        fit = apart[before, token] = self.fits(before, token)
                    if not fit:
                        continue
                last[end] = token, start
                return token, start
        last[end] = "", 0  # a token would span what is emitted, so no later path leads through here
        return "", 0

    def pieces(self, text: str) -> list[str]:
        """The words of a text as the file's normaliser and splitter give them, in byte letters."""
        normalizer, splitter = self.library.normalizer, self.library.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [p for p, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def word(self, piece: str) -> Iterator[str]:
        """Tokens of one word, streamed symbol by symbol."""
        return self.tokens([*piece[:-1], piece[-1] + self.end])

    def encode(self, text: str) -> list[str]:
        """Tokens of a text.  Special tokens written out in the text stay whole."""
        if self.lowers and plain_letters(text):
            return list(self.word(in_byte_letters(text.lower())))
        out, at = [], 0
        while at < len(text):
            cuts = [(p, -len(s), s) for s in self.specials if (p := text.find(s, at)) >= 0]
            stop, _, special = min(cuts, default=(len(text), 0, ""))
            for piece in self.pieces(text[at:stop]) if stop > at else []:
                out += [t for t in self.word(piece) if t in self.vocab]
            if special:
                out.append(special)
            at = stop + len(special)
        return out

    def ids(self, tokens: list[str]) -> list[int]:
        return [self.vocab[t] if t in self.vocab else self.specials[t] for t in tokens]


class ByteDecoder:
    """Turns ids into text as they come: each stands for bytes, and a character split over ids waits for its rest."""

    def __init__(self, pieces: dict[int, bytes], separator: bytes = b""):
        self.pieces, self.separator, self.started = pieces, separator, False
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        data = self.separator.join(map(self.pieces.__getitem__, ids))
        if self.started:
            data = self.separator + data
        self.started = True
        return self.state.decode(data)

    def close(self) -> str:
        """What is left of an unfinished character; the decoder is then ready for the next text."""
        rest, self.started = self.state.decode(b"", final=True), False
        self.state.reset()
        return rest

    def text(self, ids: array.array) -> str:
        """A whole text, a block of ids at a time."""
        blocks = (ids[at:at + _BLOCK] for at in range(0, len(ids), _BLOCK))
        return "".join(map(self.feed, blocks)) + self.close()


def file_decoder(definition: str, library: Tokenizer | None = None) -> ByteDecoder:
    """A decoder that writes what the tokenizer file's own one does, special tokens kept.

    A file without a decoder gives the tokens' names parted by spaces, a byte-level one
    gives the bytes that the names' letters stand for.  Other kinds are an error.
    """
    library = library or Tokenizer.from_str(definition)
    kind = type(library.decoder).__name__ if library.decoder else None
    if kind not in (None, "ByteLevel"):
        raise ValueError(f"decoder {kind} is not supported")
    names = {i: t for t, i in library.get_vocab(with_added_tokens=True).items()}
    if kind is None:
        return ByteDecoder({i: t.encode() for i, t in names.items()}, b" ")
    letters = byte_letters()
    return ByteDecoder({i: bytes(map(letters.__getitem__, t)) if letters.keys() >= set(t) else t.encode()
                        for i, t in names.items()})


def read_definition(docs: DataFrame, path: str) -> str:
    """The tokenizer file's content, read by Spark so that any store will do."""
    return docs.sparkSession.read.text(path, wholetext=True).first()[0]


def encode_decode(docs: DataFrame, definition: str, text_col: str = "text") -> Column:
    """A struct column ``ids, n_tokens, decoded``: the text encoded, then decoded from the ids alone.

    ``ids`` are little-endian unsigned 32-bit integers.  ``decoded`` is what ``file_decoder``
    makes of them.
    Null and empty texts give no ids and an empty text.
    """
    shared = prepare(docs.sparkSession).sparkContext.broadcast(definition)

    @F.pandas_udf("ids binary, n_tokens long, decoded string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = BpeTransducer(shared.value)
        coder = WordCoder(lambda text: array.array("I", bpe.ids(bpe.encode(text))).tobytes())
        decoder = file_decoder(shared.value, bpe.library)
        for texts in batches:
            out = []
            for text in texts:
                data = coder(text)
                ids = array.array("I", data)
                out.append((data, len(ids), decoder.text(ids)))
            yield pd.DataFrame(out, columns=["ids", "n_tokens", "decoded"])

    return code(text_or_empty(text_col))


def readable(ids: bytes, definition: str) -> str:
    """The text that encoded ids stand for, each word followed by a space where the vocabulary marks word ends."""
    model, letters = json.loads(definition)["model"], byte_letters()
    end = model.get("end_of_word_suffix") or ""
    pieces = {}
    for token, i in model["vocab"].items():
        last = bool(end) and token.endswith(end)
        body = token[:-len(end)] if last else token
        pieces[i] = bytes(letters[c] for c in body if c in letters) + b" " * last
    return ByteDecoder(pieces).text(array.array("I", ids))
