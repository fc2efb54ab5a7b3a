"""Writers: the event archive, the view copies, keyed serving tables, text
files and topics."""
