"""SentencePiece encoding and decoding, with a model file compiled to weighted finite-state transducers."""
