"""In-memory reference implementation of the Merkle manifest, storing each level as a list."""

from hashlib import sha256
from itertools import groupby


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof: its (left, right) siblings at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for position, proof in zip(positions, proofs):
            start = position - position % 16
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + 16]),
                )
            )
        nodes = [
            digest(*nodes[start : start + 16]) for start in range(0, len(nodes), 16)
        ]
        positions = [position // 16 for position in positions]
    return nodes[0], proofs


def reference_proofs(rows: list[tuple]) -> list[tuple]:
    """Return (row, leaf, subroot, root, proof) for each row. Rows must start with id and source."""

    def sort_key(row: tuple) -> tuple:
        source_key = (row[1] is not None, (row[1] or "").encode())
        return *source_key, row[0] is not None, row[0] or 0, hash_leaf(row)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_merkle_tree(list(map(hash_leaf, group))) for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (row, hash_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]
