FROM books
