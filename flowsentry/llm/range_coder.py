"""A range coder for blocks of token ids, using an adaptive context-mixing model.

A token's probability is a weighted sum of three predictions: the token frequencies so far
(order 0), the usual successor of the previous token (order 1), and the usual successor of the
previous two (order 2). The weights are learned online, separately for each combination of the two
predictors' confidence and agreement. The decoder rebuilds the same model from the decoded tokens,
so no frequency table is stored, and every block starts with a fresh model.

A block is split into lanes of consecutive tokens. Each lane has its own coder state, but all lanes
share the model and advance in lockstep, so the per-token work is vectorised.
"""

import numpy as np

from flowsentry.llm.batches import lengths_to_offsets

_MAX_LANES = 8_000
_MIN_LANE_IDS = 256
_WEIGHT_BITS = 8
_ORDER2_BITS = 18
_CONFIDENCE_BITS = 2
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_NUM_MIXER_CONTEXTS = 2 << 2 * _CONFIDENCE_BITS
MAX_ALPHABET = (1 << 20) - 1

# Each lane's range is kept between 2**32 and 2**48 by renormalising in 16-bit words.
_WORD_BITS = 16
_STATE_WORDS = 3
_LOW_BITS = _WORD_BITS * (_STATE_WORDS - 1)
_MIN_RANGE = 1 << _LOW_BITS
_FULL_RANGE = _MIN_RANGE << _WORD_BITS


def encode(ids: np.ndarray, alphabet_size: int) -> bytes:
    """Compress a non-empty array of token ids, all of which must be below ``alphabet_size``."""
    if alphabet_size > MAX_ALPHABET:
        raise ValueError(f"Ids must be below {MAX_ALPHABET}")
    n_lanes, n_steps = _lane_shape(len(ids))
    ids_by_step = np.resize(ids, (n_lanes, n_steps)).T.astype(np.int32, order="C")
    model = _Mixture(alphabet_size, n_lanes)
    encoder = _Encoder(n_lanes, n_steps)
    for step_ids in ids_by_step:
        model.predict()
        encoder.narrow(*model.interval(step_ids), model.total_bits)
        model.learn(step_ids)
    return encoder.finish()


def decode(payload: bytes, n_tokens: int, alphabet_size: int) -> np.ndarray:
    """Decompress ``n_tokens`` token ids from a ``payload`` produced by ``encode``."""
    n_lanes, n_steps = _lane_shape(n_tokens)
    ids_by_step = np.empty((n_steps, n_lanes), "<u4")
    model = _Mixture(alphabet_size, n_lanes)
    decoder = _Decoder(payload, n_lanes, n_steps)
    for step in range(n_steps):
        model.predict()
        ids_by_step[step] = step_ids = model.id_at(decoder.point(model.total_bits))
        decoder.narrow(*model.interval(step_ids))
        model.learn(step_ids)
    return ids_by_step.T.ravel()[:n_tokens]


def _lane_shape(n_tokens: int) -> tuple[int, int]:
    n_lanes = min(max(n_tokens // _MIN_LANE_IDS, 1), _MAX_LANES)
    return n_lanes, -(-n_tokens // n_lanes)


def _count_type(n_steps: int) -> str:
    """Return the dtype for per-lane word counts. Each token emits at most two words."""
    return "<u2" if 2 * n_steps + _STATE_WORDS < 1 << 16 else "<u4"


class _SuccessorPredictor:
    """Predicts each context's next token by running majority vote, with the lead as confidence."""

    def __init__(self, n_contexts: int) -> None:
        self._table = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        self._entries = self._table.take(self._contexts)
        self.ids = self._entries >> _CONFIDENCE_BITS
        self.confidence = self._entries & _MAX_CONFIDENCE

    def learn(self, actual_ids: np.ndarray, hit: np.ndarray) -> None:
        missed = ~hit
        vote = (hit & (self.confidence < _MAX_CONFIDENCE)).view(np.int8) - missed.view(
            np.int8
        )
        entries = self._entries + vote
        replace_mask = missed & (self.confidence == 0)
        entries += replace_mask * ((actual_ids << _CONFIDENCE_BITS) - entries)
        self._table[self._contexts] = entries


class _Mixture:
    """Mixture distribution of each lane's next token, as integer intervals below 2**total_bits."""

    def __init__(self, alphabet_size: int, n_lanes: int) -> None:
        self._order0_bits = max(alphabet_size.bit_length(), 10) + 2
        self.total_bits = self._order0_bits + _WEIGHT_BITS
        self._order1 = _SuccessorPredictor(alphabet_size)
        self._order2 = _SuccessorPredictor(1 << _ORDER2_BITS)
        self._last = self._before_last = np.zeros(n_lanes, np.uint32)
        self._id_counts = np.zeros(alphabet_size, np.int64)
        # Hit counts per mixer context: neither predictor, order 1 only, order 2 only, both.
        self._outcome_counts = np.tile(np.array([2, 1, 1, 0]), (_NUM_MIXER_CONTEXTS, 1))
        self._new_ids, self._new_outcomes = [], []
        self._steps = 0
        self._rebuild()

    def predict(self) -> None:
        """Look up each lane's order-1 and order-2 predictions and their mixing weights."""
        pair_hash = self._last * np.uint32(0x9E3779B1) + self._before_last * np.uint32(
            0x85EBCA77
        )
        order1, order2 = self._order1, self._order2
        order1.look_up(self._last)
        order2.look_up(pair_hash >> 32 - _ORDER2_BITS)
        confidences = order1.confidence << _CONFIDENCE_BITS | order2.confidence
        self._situation = confidences << 1 | (order1.ids == order2.ids)
        weights = self._shares.take(self._situation)
        weight1 = weights >> _WEIGHT_BITS
        weight2 = weights & (1 << _WEIGHT_BITS) - 1
        self._weight0 = (1 << _WEIGHT_BITS) - weight1 - weight2
        self._mass1, self._mass2 = (
            weight1 << self._order0_bits,
            weight2 << self._order0_bits,
        )

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the coding interval for each lane's token."""
        pred1 = self._order1.ids
        pred2 = self._order2.ids
        index = ids.astype(np.intp)
        self._hit1, self._hit2 = pred1 == ids, pred2 == ids
        start = self._weight0 * self._starts.take(index)
        start += self._mass1 * (pred1 < ids) + self._mass2 * (pred2 < ids)
        size = self._weight0 * self._sizes.take(index)
        size += self._mass1 * self._hit1 + self._mass2 * self._hit2
        return start, size

    def id_at(self, target: np.ndarray) -> np.ndarray:
        """Return the token id whose interval contains each lane's ``target``."""
        pred1, pred2 = self._order1.ids, self._order2.ids
        pred1_first = pred1 <= pred2
        start1 = self._weight0 * self._starts.take(pred1) + self._mass2 * ~pred1_first
        start2 = self._weight0 * self._starts.take(pred2) + self._mass1 * pred1_first
        # Subtracting the predictors' mass below the target reduces this to an order-0 lookup.
        mass_below = np.minimum(np.maximum(target, start1) - start1, self._mass1)
        mass_below += np.minimum(np.maximum(target, start2) - start2, self._mass2)
        return self._owners.take(
            ((target - mass_below) / self._weight0).astype(np.intp)
        )

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with the tokens whose intervals were just coded."""
        self._order1.learn(ids, self._hit1)
        self._order2.learn(ids, self._hit2)
        self._before_last, self._last = self._last, ids.view(np.uint32)
        hits = self._hit1.view(np.uint8) + self._hit2.view(np.uint8) * 2
        self._new_ids.append(ids)
        self._new_outcomes.append(self._situation.astype(np.uint8) * 4 + hits)
        self._steps += 1
        if 3 * len(self._new_ids) >= self._steps:
            self._absorb(self._id_counts, self._new_ids)
            self._absorb(self._outcome_counts.reshape(-1), self._new_outcomes)
            self._rebuild()

    @staticmethod
    def _absorb(counts: np.ndarray, pending: list[np.ndarray]) -> None:
        counts += np.bincount(np.concatenate(pending), minlength=len(counts))
        pending.clear()

    def _rebuild(self) -> None:
        """Recompute frequencies and weights, using integers for cross-platform determinism."""
        counts = self._id_counts
        alphabet_size = len(self._id_counts)
        remaining_mass = (1 << self._order0_bits) - alphabet_size
        self._sizes = (1 + counts * remaining_mass // max(counts.sum(), 1)).astype(
            np.int32
        )
        self._starts = lengths_to_offsets(self._sizes).astype(np.int32)
        self._owners = np.repeat(np.arange(alphabet_size, dtype=np.int32), self._sizes)
        outcomes = self._outcome_counts
        scores = 2 * outcomes[:, 1:3] + outcomes[:, 3:]
        weights = (
            scores
            * ((1 << _WEIGHT_BITS) - 1)
            // (2 * outcomes.sum(axis=1, keepdims=True))
        )
        self._shares = (weights[:, 0] << _WEIGHT_BITS | weights[:, 1]).astype(np.int32)


class _Encoder:
    def __init__(self, n_lanes: int, n_steps: int) -> None:
        self._low = np.zeros(n_lanes, np.int64)
        self._range = np.full(n_lanes, _FULL_RANGE)
        # A carry can overflow a 16-bit word; carries are propagated in finish().
        self._words = np.zeros((2 * n_steps + _STATE_WORDS, n_lanes), np.uint32)
        self._cursor = np.arange(n_lanes)
        self._count_type = _count_type(n_steps)

    def narrow(self, start: np.ndarray, size: np.ndarray, total_bits: int) -> None:
        unit = self._range >> total_bits
        self._low += unit * start
        self._range = unit * size
        while len(lanes := np.flatnonzero(self._range < _MIN_RANGE)):
            self._emit(lanes)
            self._range[lanes] = self._range.take(lanes) << _WORD_BITS

    def finish(self) -> bytes:
        """Flush the encoder and return the per-lane word counts followed by each lane's words."""
        n_lanes = len(self._low)
        for _ in range(_STATE_WORDS):
            self._emit(np.arange(n_lanes))
        counts = self._cursor // n_lanes
        words = self._words[: counts.max()]
        for i in range(len(words) - 1, 0, -1):
            words[i - 1] += words[i] >> _WORD_BITS
        written = np.arange(len(words)) < counts[:, None]
        return (
            counts.astype(self._count_type).tobytes()
            + words.astype("<u2").T[written].tobytes()
        )

    def _emit(self, lanes: np.ndarray) -> None:
        low = self._low.take(lanes)
        cursor = self._cursor.take(lanes)
        self._words.reshape(-1)[cursor] = (low >> _LOW_BITS).astype(np.uint32)
        self._low[lanes] = (low & _MIN_RANGE - 1) << _WORD_BITS
        self._cursor[lanes] = cursor + len(self._low)


class _Decoder:
    def __init__(self, payload: bytes, n_lanes: int, n_steps: int) -> None:
        counts = np.frombuffer(payload, _count_type(n_steps), n_lanes)
        self._cursor = lengths_to_offsets(counts)[:-1]
        self._words = np.frombuffer(payload, "<u2", offset=counts.nbytes)
        self._range = np.full(n_lanes, _FULL_RANGE)
        self._code = np.zeros(n_lanes, np.int64)
        for _ in range(_STATE_WORDS):
            self._consume(np.arange(n_lanes))

    def point(self, total_bits: int) -> np.ndarray:
        self._unit = self._range >> total_bits
        # Truncated float64 division is exact for integers below 2**53.
        return (self._code / self._unit).astype(np.int32)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        self._code -= self._unit * start
        self._range = self._unit * size
        while len(lanes := np.flatnonzero(self._range < _MIN_RANGE)):
            self._consume(lanes)
            self._range[lanes] = self._range.take(lanes) << _WORD_BITS

    def _consume(self, lanes: np.ndarray) -> None:
        cursor = self._cursor.take(lanes)
        self._code[lanes] = self._code.take(lanes) << _WORD_BITS | self._words.take(
            cursor
        )
        self._cursor[lanes] = cursor + 1
