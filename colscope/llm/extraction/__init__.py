"""Main text extraction from web pages, using a bidirectional LSTM to classify text blocks."""

from colscope.llm.extraction.labeller import (
    extract_main_text,
    fit_labeller,
    train_labeller,
)
from colscope.llm.extraction.lstm import BiLstm

__all__ = ["BiLstm", "extract_main_text", "fit_labeller", "train_labeller"]
