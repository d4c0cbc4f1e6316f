"""Source table definitions for a text corpus."""

from wickline.sources.tables import SourceTable

DOCUMENTS = SourceTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = SourceTable("pages", {"page_id": "bigint", "url": "string", "html": "string"})
BENCHMARK = SourceTable("benchmark", {"item_id": "bigint", "text": "string"})
LABELS = SourceTable("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
