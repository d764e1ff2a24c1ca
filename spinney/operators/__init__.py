"""DataFrame-to-DataFrame operators. Group keys, passed as ``by``, must not be null."""
