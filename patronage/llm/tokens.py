"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import itertools
import os
import string
import threading

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES = 8_000_000  # of text whose words are looked up together
MARK = "|"  # stands between words that are encoded together
# End a word whose letters are known without them.  The other punctuation closes control strings such as <s> or [INST].
_STOPS = "".join(sorted(set(string.punctuation) - set("]>}|")))
_OLD_LETTERS = "\u0530"  # below it, Python and tokenizers agree on what a letter is


def tokenizer_path(file: str) -> str:
    """``file``, in the folder named by TOKENIZER_DIR unless it is an absolute path."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), file)


class TextEncoder:
    """Encodes texts; the ids equal ``tokenizer.encode(text, add_special_tokens=False).ids``.

    Where a tokenizer drops white space and never looks across it, a text's ids
    are those of its words in a row.  Words repeat, so the first ``most_words``
    different ones, which include the frequent ones, are encoded once and
    remembered.  They are forgotten after ``idle_seconds`` without a text, since a
    Python worker lives on and has other work then.  Other tokenizers encode each
    text as a whole.
    """

    def __init__(self, file: str, most_words: int = 500_000, idle_seconds: float = 5.0):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path(file))
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.most_words, self.idle_seconds = most_words, idle_seconds
        self.known: dict[str, bytes] = {}
        self.idle = threading.Timer(idle_seconds, self.forget)
        apart = [self._whole(x) for x in ("One,", "two's", "3")]
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last, self.mark = np.zeros((2, max(vocabulary.values()) + 1), bool)
        self.last[[k for token, k in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.mark[np.frombuffer(self._whole(MARK), self.dtype)] = True
        self.by_word = self._whole(" One,  two's\n3 ") == b"".join(apart)
        self.by_stop = all(self._whole(w + x) == self._whole(w) + self._whole(x) for w in ("One", "été") for x in (*_STOPS, "?!", ".)"))
        self.uncased = self._whole(string.ascii_uppercase) == self._whole(string.ascii_lowercase)

    def forget(self) -> None:
        """Free the remembered words; a call that is using them keeps its own reference."""
        self.known = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _joined(self, words: list[str], between: str, ends: np.ndarray) -> dict[str, bytes]:
        """Ids of ``words`` encoded 200 at a time, where ``ends`` says of each id whether it is a word's last.

        Leaves out lists of words whose ends can't be told apart.
        """
        lists, known = [words[at : at + 200] for at in range(0, len(words), 200)], {}
        found = self.tokenizer.encode_batch_fast([between.join([*x, ""]) for x in lists], add_special_tokens=False)
        for part, encoded in zip(lists, found):
            ids = np.array(encoded.ids, self.dtype)
            stops = ((np.flatnonzero(ends[ids]) + 1) * self.dtype.itemsize).tolist()
            if len(stops) == len(part):
                data = ids.tobytes()
                known.update({w: data[a:b] for w, a, b in zip(part, [0, *stops], stops)})
        return known

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        """Ids of many words at once.

        Words of letters show their ends where the vocabulary has tokens of its own
        for them; between others stands a mark, whose id is cut off again.
        """
        letters = [w for w in words if w.lower().isalpha()] if self.last.any() else []
        known = self._joined(letters, " ", self.last)
        others = [w for w in words if w not in known and MARK not in w]
        size = self.dtype.itemsize
        known |= {w: ids[:-size] for w, ids in self._joined(others, f" {MARK} ", self.mark).items()}
        return known | {w: self._whole(w) for w in words if w not in known}

    def _learn(self, words: list[str], known: dict[str, bytes]) -> dict[str, bytes]:
        """Ids of new ``words``.

        One that ends in stops after a letter has those of the word before them and
        of the stops; that word is encoded in small letters if case makes no difference.
        """
        cut, parts = {}, set()
        for word in words:
            stem = word.rstrip(_STOPS) if self.by_stop else word
            if not stem or stem[-1] >= _OLD_LETTERS or not stem[-1].isalpha():
                stem = word
            root = stem.lower() if self.uncased and stem.isascii() else stem
            if root == word:
                parts.add(word)
            else:
                cut[word] = root, word[len(stem) :]
                parts.update(cut[word])
        found = self._encode([x for x in parts if x not in known])
        for word, ends in cut.items():
            found[word] = b"".join([found[x] if x in found else known[x] for x in ends])
        return found

    def _by_word(self, texts: pa.Array) -> list[np.ndarray]:
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words, known = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), self.known
        ids = list(map(known.get, words))
        new = [k for k, x in enumerate(ids) if x is None]
        if new:
            learned = self._learn([words[k] for k in new], known)
            for k in new:
                ids[k] = learned[words[k]]
            known.update(itertools.islice(learned.items(), max(0, self.most_words - len(known))))
        placed = pa.array(ids, pa.large_binary()).take(coded.indices)
        _, ends, data = placed.buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()] // self.dtype.itemsize
        data = np.frombuffer(data or b"", self.dtype)
        return [data[a:b] for a, b in itertools.pairwise(ends.tolist())]

    def __call__(self, texts: pa.Array | list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        if not self.by_word:
            found = self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)
            return [np.array(x.ids, self.dtype) for x in found]
        self.idle.cancel()
        out, at, ends = [], 0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        while at < len(texts):  # some megabytes at a time
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BYTES, "right")))
            out += self._by_word(texts[at:to])
            at = to
        self.idle = threading.Timer(self.idle_seconds, self.forget)
        self.idle.daemon = True
        self.idle.start()
        return out


@functools.lru_cache(4)
def encoder(file: str) -> TextEncoder:
    """One encoder per file and Python worker."""
    return TextEncoder(file)
