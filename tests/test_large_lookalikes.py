"""Check that entity resolution graph edges stay compact regardless of document hash length."""

from feedmirror import schemas
from feedmirror.identity import lookalikes
from feedmirror.models.person_match import MatchModel
from feedmirror.operators.graph import connected_components
from feedmirror.sources.datasets import read_table
from tests.rows import person, table, values


def test_edges_use_numeric_ids_and_entity_id_is_min_document_hash(
    spark, sample_dir, monkeypatch
):
    edge_dtypes = set()

    def connected_components_spy(edges):
        edge_dtypes.update(dtype for _, dtype in edges.dtypes)
        return connected_components(edges)

    monkeypatch.setattr(lookalikes, "connected_components", connected_components_spy)
    documents = [letter * 128 for letter in "abcdef"]
    # One synthetic person with six different documents.
    rows = [
        person(None, document, "Example St 1", nm_i="Given", nm_o="Middle")
        for document in documents
    ]
    model = MatchModel.fit(
        read_table(spark, sample_dir, "person_pairs"), lookalikes.PROFILE_FIELDS
    )
    resolved = lookalikes.resolve_entities(
        table(spark, schemas.PERSON_MIRROR, rows[::-1]), model
    )
    assert values(resolved, "hash_dc", "entity_id", "n_clusters") == [
        (doc, documents[0], 6) for doc in documents
    ]
    assert edge_dtypes == {"bigint"}
