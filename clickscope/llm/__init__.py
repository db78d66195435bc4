"""Operators that prepare text, chats, URLs and vectors as training data.

Each module holds one operator with a general DataFrame interface, and the
report that applies it to a folder of tables. Nothing else in the library
imports this subpackage.
"""
