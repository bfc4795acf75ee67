"""DataFrame transformations that do not involve model computation.

Terminology:

* A **line** is one ``(seq_id, pos, token)`` record of the corpus. Duplicate rows count as one line.
* The **lexicon** maps each key to one vector. A token is **known** if it is a lexicon key, and
  **wide** if its vector has at least ``dim`` values.
* A **window** is ``size`` lines at consecutive positions in one sequence, indexed by 0-based
  **slots**. It is **complete** if all its tokens are known.
* An **example** is a window of wide tokens whose next line exists and is known. The **label** of a
  slot is the token that follows it.
"""
