from clickmill.cli import main

main()
