import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillcast.llm.bpe import decode_documents
from tillcast.llm.queries import ENCODING_TOKENIZER
from tillcast.llm.vocabulary import get_tokenizer_path
from tillcast.llm.workspace import Workspace


def make_texts_with_known_defects() -> dict[int, str]:
    rng = random.Random(9)
    texts = {doc_id: generate_text(rng, rng.randint(150, 300)) for doc_id in range(130)}
    passage = generate_text(rng, 70)
    return texts | {
        200: texts[0],
        201: apply_random_edits(rng, texts[1], 1),
        202: texts[2].replace(" ", "$$$ "),
        203: "too short",
        204: f"{generate_text(rng, 100)} first {passage}",
        205: f"{generate_text(rng, 100)} second {passage}",
    }


def test_removes_injected_defects_and_preserves_clean_documents(spark, tmp_path):
    texts = make_texts_with_known_defects()
    pq.write_table(
        create_documents_df(spark, texts.items()).toArrow(),
        tmp_path / "documents.parquet",
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    rows = decode_documents(result_df, get_tokenizer_path(ENCODING_TOKENIZER)).collect()
    assert {row.doc_id for row in rows} == {*range(130), 204, 205}
    assert len(rows) == pytest.approx(1.5 * 132, rel=0.05)
    texts[205] = texts[205].partition(" second ")[0] + " second "
    for row in rows:
        assert row.n_chars == len(texts[row.doc_id])
        tokens = row.decoded.replace("</w>", "").split()
        assert "".join(tokens) == "".join(texts[row.doc_id].split())


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_edge_cases_and_empty_input(spark, name, stage, rows):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = stage(spark, docs, "")
    assert result_df.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
    assert bool(result_df.collect()) == bool(rows)


def test_workspace_deletes_staged_tables_on_exit(spark):
    with Workspace(spark) as workspace:
        files = [
            Path(urlparse(uri).path)
            for uri in workspace.stage(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
