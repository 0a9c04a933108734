"""Pure-Python reference implementation used to verify the distributed Merkle manifest."""

from hashlib import sha256


def digest(*texts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated texts."""
    return sha256("".join(texts).encode()).hexdigest()


def leaf(*fields) -> str:
    """Return the leaf hash of a row."""
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def compute_root_from_proof(node: str, proof: list[tuple[str, str]]) -> str:
    """Compute the Merkle root from a leaf hash and its inclusion proof."""
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and an inclusion proof for each leaf."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // span, fanout)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, span = [digest(*group) for group in groups], span * fanout
    return nodes[0], proofs


def build_manifest(documents: list[tuple], fanout: int) -> list[tuple]:
    """Return ``(document, leaf, subroot, root, proof)`` for each (doc_id, text, lang, source, n_chars) row."""
    subtrees = []
    for source in sorted(
        {row[3] for row in documents},
        key=lambda name: (name is not None, (name or "").encode()),
    ):
        entries = [
            (row, leaf(row[0], row[3], row[2], row[4], row[1]))
            for row in documents
            if row[3] == source
        ]
        entries.sort(
            key=lambda entry: (entry[0][0] is not None, entry[0][0] or 0, entry[1])
        )
        subtrees.append((entries, *tree([node for _, node in entries], fanout)))
    root, subroot_proofs = tree([subroot for _, subroot, _ in subtrees], fanout)
    return [
        (*entry, subroot, root, proof + subroot_proof)
        for (entries, subroot, proofs), subroot_proof in zip(subtrees, subroot_proofs)
        for entry, proof in zip(entries, proofs)
    ]
