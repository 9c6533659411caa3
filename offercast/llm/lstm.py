"""A bidirectional LSTM in NumPy that outputs one logit per item for a batch of sequences.

Both directions and all sequences are processed together. The first array axis is the direction,
and each time step covers the sequences that are still active, sorted by descending length.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from offercast.llm.text import counts_to_offsets

Weights = dict[str, np.ndarray]


class Step(NamedTuple):
    items: np.ndarray
    seen: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed_cell: np.ndarray
    state: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_weights(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape, np.float32) * shape[1] ** -0.5

    return {
        "gates": sample_weights(2, input_size + hidden_size, 4 * hidden_size),
        "output": sample_weights(2, hidden_size, 1),
    }


def forward_steps(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray
) -> Iterator[Step]:
    """Run the forward pass in both directions, yielding one ``Step`` per time step.

    ``inputs`` holds the concatenated sequences and ``lengths`` the number of rows in each.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    offsets = counts_to_offsets(lengths)
    endpoints = np.stack([offsets[:-1], offsets[1:] - 1])[:, longest_first]
    state = cell = np.zeros((2, len(lengths), weights["output"].shape[1]), inputs.dtype)
    for step, num_active in enumerate(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    ):
        indices = endpoints[:, :num_active] + [[step], [-step]]
        gate_inputs = np.concatenate([inputs[indices], state[:, :num_active]], axis=2)
        gates = np.tanh(gate_inputs @ weights["gates"])
        prev_cell = cell[:, :num_active]
        forget_gate, input_gate, output_gate, candidate = _open(gates)
        cell = forget_gate * prev_cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        state = output_gate * tanh_cell
        yield Step(indices, gate_inputs, gates, prev_cell, tanh_cell, state)


def compute_logits(
    weights: Weights, trace: Iterable[Step], num_items: int
) -> np.ndarray:
    logits_by_direction = np.zeros((2, num_items))
    for step in trace:
        logits_by_direction[[[0], [1]], step.items] = (step.state @ weights["output"])[
            :, :, 0
        ]
    return logits_by_direction.sum(axis=0)


def backpropagate(
    weights: Weights, trace: list[Step], d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the logit gradients through time and return the weight and input gradients."""
    hidden_size = weights["output"].shape[1]
    d_weights = {name: np.zeros_like(weights[name]) for name in ("gates", "output")}
    d_inputs = np.zeros(
        (2, len(d_logits), weights["gates"].shape[1] - hidden_size), d_logits.dtype
    )
    d_state_next = np.zeros_like(trace[0].state)
    d_cell_next = np.zeros_like(trace[0].state)
    for step in reversed(trace):
        num_active = step.items.shape[1]
        d_step_logits = d_logits[step.items][:, :, None]
        forget_gate, input_gate, output_gate, candidate = _open(step.gates)
        d_state = d_state_next[:, :num_active] + d_step_logits * weights["output"].mT
        d_cell = d_cell_next[:, :num_active] + d_state * output_gate * (
            1 - step.squashed_cell**2
        )
        d_sigmoid_gates = [
            d_cell * step.cell_before,
            d_cell * candidate,
            d_state * step.squashed_cell,
        ]
        d_gates = np.concatenate([*d_sigmoid_gates, 2 * d_cell * input_gate], axis=2)
        d_gates *= (1 - step.gates**2) / 2
        d_gate_inputs = d_gates @ weights["gates"].mT
        d_weights["output"] += step.state.mT @ d_step_logits
        d_weights["gates"] += step.seen.mT @ d_gates
        d_inputs[[[0], [1]], step.items] = d_gate_inputs[:, :, :-hidden_size]
        d_state_next[:, :num_active], d_cell_next[:, :num_active] = (
            d_gate_inputs[:, :, -hidden_size:],
            d_cell * forget_gate,
        )
    return d_weights, d_inputs.sum(axis=0)


def _open(gates: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the forget, input and output gates (tanh rescaled to sigmoid) and cell candidate."""
    size = gates.shape[2] // 4
    sigmoids = (gates[:, :, : 3 * size] + 1) / 2
    return (
        sigmoids[..., :size],
        sigmoids[..., size:-size],
        sigmoids[..., -size:],
        gates[..., -size:],
    )
